"""Finds documents that contain passages of a benchmark, word substitutions included.

Spaced seeds: a mask picks some words of a stretch and ignores the others, so a replaced word at an
ignored place doesn't hide a match.  The hashes of both sides are joined, and the words around every
hit are compared.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbook.llm.shared import saved

#: Places of the words that count.  With any two words of WINDOW replaced, one of the masks still fits.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
WINDOW, MISSES = 13, 2
SHORTEST = 8
#: Items under FEW words may have one word replaced, which leaves their first or their second four words whole.
FEW = 10
SHORT_MASKS = ((0, 1, 2, 3),)
BEFORE = WINDOW - min(max(m) + 1 for m in MASKS)
AROUND = BEFORE + WINDOW
FILTER_BITS = 21


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), F.array().cast("array<string>"))


def _common(masks: tuple[tuple[int, ...], ...]) -> tuple[int, ...]:
    """Places that all masks share; one cheap look at these words rules out nearly every stretch."""
    return tuple(sorted(set(masks[0]).intersection(*masks[1:])))


def _places(words: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    span = min(max(m) + 1 for m in masks)
    return F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span)).otherwise(F.array().cast("array<int>"))


def _key(places: tuple[int, ...], words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in places))


def _around(words: Column, at: Column) -> Column:
    """The words of every window around a seed; null beyond the text's ends."""
    return F.transform(F.sequence(F.lit(-BEFORE), F.lit(WINDOW - 1)), lambda k: F.get(words, at + k))


def _probes(key: Column) -> tuple[Column, Column]:
    size = F.lit(1 << FILTER_BITS)
    return F.pmod(key, size), F.pmod(F.shiftright(key, 32), size)


def _bit(bits: Column, place: Column) -> Column:
    word = F.get(bits, F.shiftright(place, 6).cast("int"))
    return F.call_function("getbit", word, (place % 64).cast("int")) == 1


def benchmark_seeds(benchmark: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Every masked hash of the items that ``masks`` are for: mask, key, item_id, item_words (around it), need and common (the
    hash of the places that all masks share)."""
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words"))
    items = items.where(F.size("words").between(SHORTEST, FEW - 1) if masks == SHORT_MASKS else F.size("words") >= FEW)
    need = F.least(F.lit(WINDOW - MISSES), F.size("words") - F.floor(F.size("words") * MISSES / WINDOW))
    at = items.select("item_id", "words", need.cast("int").alias("need"), F.explode(_places(F.col("words"), masks)).alias("at"))
    keys = F.array(*(_key(m, F.col("words"), F.col("at")) for m in masks))
    around = _around(F.col("words"), F.col("at")).alias("item_words")
    common = _key(_common(masks), F.col("words"), F.col("at")).alias("common")
    return at.select("item_id", "need", around, common, F.posexplode(keys).alias("mask", "key")).distinct()


def seed_filter(seeds: DataFrame) -> Column:
    """A Bloom filter of the seeds' common words as an array of 64-bit words, of the same size for any benchmark."""
    bits = seeds.select(F.explode(F.array(*_probes(F.col("common")))).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    every = seeds.sparkSession.range(1 << FILTER_BITS - 6).withColumnRenamed("id", "word").join(words, "word", "left")
    filled = every.select(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("entry"))
    return filled.agg(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["bits"]).alias("bits")).scalar()


def contaminated(documents: DataFrame, benchmark: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    They share one if 11 of 13 successive words agree, place by place; of an item with fewer words, as
    large a part of all its words.  Words are runs of letters and digits in lower case.  Items under 8
    words say too little to tell and match nothing, nor do null and empty texts.

    ``keys`` name the document's columns to return; rows that agree on them count as one document.
    Other columns are not read.  Further columns: item_id, first_word (where the first matching window
    starts, from 0; below 0 if it starts before the text) and agreeing (words that agree in the best).

    Documents are never shuffled: a filter of fixed size drops nearly all places that match nothing.
    """
    seeds = saved(benchmark_seeds(benchmark, MASKS), "benchmark-seeds")
    short = saved(benchmark_seeds(benchmark, SHORT_MASKS), "benchmark-seeds")
    best = _agreeing(documents, seeds, keys, MASKS)
    if not short.isEmpty():
        best = best.union(_agreeing(documents, short, keys, SHORT_MASKS))
    return best.groupBy(*keys, "item_id").agg(F.min("first_word").alias("first_word"), F.max("agreeing").alias("agreeing"))


def _agreeing(documents: DataFrame, seeds: DataFrame, keys: list[str], masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """The best window around every seed that a document shares, if enough of its words agree."""
    bits = seed_filter(seeds)
    words = documents.select(*keys, word_list(F.col("text")).alias("__words"))
    places = words.select(*keys, "__words", F.explode(_places(F.col("__words"), masks)).alias("__at"))
    one, two = (_bit(bits, p) for p in _probes(_key(_common(masks), F.col("__words"), F.col("__at"))))
    # The shuffle of the few places left ends the scan's compiled loop, which is only fast while it is short.
    found = places.where(one & two).select(*keys, "__at", _around(F.col("__words"), F.col("__at")).alias("__near")).repartition(*keys, "__at")
    own = F.array(*(_key(m, F.col("__near"), F.lit(BEFORE)) for m in masks))
    hits = found.select("*", F.posexplode(own).alias("mask", "key")).join(seeds, ["mask", "key"])
    same = F.zip_with("__near", "item_words", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    windows = F.transform(
        F.sequence(F.lit(0), F.lit(AROUND - WINDOW)),
        lambda s: F.struct(F.aggregate(F.slice(F.col("__same"), s + 1, WINDOW), F.lit(0), lambda a, x: a + x).alias("agreeing"), (-s).alias("back")),
    )
    best = hits.withColumn("__same", same).withColumn("__best", F.array_max(windows)).where("__best.agreeing >= need")
    start = F.col("__at") - BEFORE - F.col("__best.back")
    return best.select(*keys, "item_id", start.alias("first_word"), F.col("__best.agreeing").alias("agreeing"))
