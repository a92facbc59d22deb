"""Mixes the sources of a corpus to target weights, with a limit on how often a document repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbook.llm.shared import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of a source that are put in order together.
SPAN_ROWS = 4096


def water_fill(sources: DataFrame, share: float, epochs: int) -> DataFrame:
    """Adds ``target``: each source's part, by weight, of ``share`` times all words.

    No target exceeds ``epochs`` times its source's words.  Sources above that limit are held at it and the
    excess goes to the others by weight, again and again until none is above.  Each round sums up the
    sources in Spark and returns three numbers.  ``sources`` needs source_size and weight (0 for none).
    """
    limit = F.col("source_size") * F.lit(epochs)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        held = F.col("weight") * F.lit(level) >= limit
        held_words, open_weight, now_full = sources.agg(
            F.coalesce(F.sum(F.when(held, limit)), F.lit(0)), F.sum(F.when(~held, F.col("weight"))), F.count_if(held)
        ).first()
        if now_full == full or not open_weight:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))
        level, full = (budget - held_words) / open_weight, now_full


def mix_sources(
    documents: DataFrame, weights: DataFrame, share: float = 1.5, epochs: int = 2, seed: int = 1, carry: tuple[str, ...] = ()
) -> DataFrame:
    """How many words a mix of ``share`` times the corpus takes from each document, repeats counted.

    ``documents`` has doc_id, text and source; ``weights`` has source and weight.  A null source is one
    source.  Sources without a weight above 0 get the target 0; of several weights for one source the
    largest counts.  Null and empty texts have no words.  ``carry`` names further columns to keep.

    A source that is to be read 1.4 times gives each document once, and then once more the documents that
    come first in an order drawn from ``seed``, doc_id and text, until the words left are used up.  So its
    words meet the target, rounded, and at most its last document is taken in part.  Reruns agree.
    The order is worked out in spans of a few thousand rows, so a source may hold any part of all rows.
    Columns: doc_id, source, size, source_size, target, taken, then those of ``carry``.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = saved(documents.select("doc_id", "source", size.alias("size"), drawn.alias("drawn"), *carry), "mix-sizes")

    weight = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").alias("weight")).where("weight > 0")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SPAN_ROWS).alias("spans"))
    known = totals.join(weight, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0, "weight")
    words = F.round("target").cast("long")
    filled = water_fill(saved(known, "mix-sources"), share, epochs).select(
        F.col("source").alias("named"),
        "source_size",
        "spans",
        "target",
        F.coalesce(F.try_divide(words, F.col("source_size")).cast("long"), F.lit(0)).alias("whole"),
    ).withColumn("left", words - F.col("whole") * F.col("source_size"))

    span = F.floor((F.col("drawn") / F.lit(2.0**64) + 0.5) * F.col("spans"))
    spread = sized.join(filled, F.col("source").eqNullSafe(F.col("named"))).drop("named").withColumn("span", span)
    earlier = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spread.groupBy("source", "span").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("named"), F.col("span").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    place = Window.partitionBy("source", "span").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("size").over(place), F.lit(0))
    ordered = spread.withColumn("inside", inside).join(before, F.col("source").eqNullSafe(F.col("named")) & (F.col("span") == F.col("at")))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - F.col("before") - F.col("inside")))
    taken = (F.col("whole") * F.col("size") + part).alias("taken")
    return ordered.select("doc_id", "source", "size", "source_size", "target", taken, *carry)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    return F.regexp_substr(text, F.concat(F.lit(r"(?s)\A(?:[\x20\x09-\x0D]*" + WORD + "){"), n, F.lit("}+")))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The texts of a mix, one row for each repetition: ``doc_id, source, repetition, text``.

    ``mix`` is the result of :func:`mix_sources` with text carried along.  A document's last repetition ends
    after the words that the mix takes of it; documents of which it takes nothing have no row.
    """
    size, left = F.col("size"), F.col("taken") - F.col("repetition") * F.col("size")
    repetitions = F.sequence(F.lit(0), (F.ceil(F.col("taken") / size) - 1).cast("int"))
    rows = mix.where("taken > 0").select("doc_id", "source", "size", "taken", "text", F.explode(repetitions).alias("repetition"))
    return rows.select("doc_id", "source", "repetition", F.when(left >= size, F.col("text")).otherwise(first_words(F.col("text"), left)).alias("text"))
