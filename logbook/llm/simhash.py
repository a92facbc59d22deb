"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Two fingerprints that differ in few bits agree fully on one of a few groups of bits.  So fingerprints
are dealt out by such groups of bits, and each shard gets a BK-tree: a node's children are keyed by
their number of differing bits from it, and a search follows only the keys within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbook.llm.components import connected_components
from logbook.llm.shared import saved, slices, whole_groups

SHARD_ROWS = 4096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case.  A text with fewer words than a
    shingle counts as one shingle.  A bit is set if it is in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[: len(words) - shingle])]
    pieces = map(joined.__getitem__, map(slice, starts, ends[shingle - 1 :]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 4, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns ``carry`` and the fingerprint as a signed 64-bit ``print`` for every row."""
    columns = ["doc_id", *carry]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(values.view(np.int64))], [*columns, "print"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *carry, "text")
    return rows.mapInArrow(each, rows.drop("text").withColumn("print", F.lit(0).cast("long")).schema)


class Forest:
    """BK-trees over many groups of fingerprints at once, built and searched level by level in numpy.

    ``group`` numbers each fingerprint's group from 0 in ascending order; the first of a group is its
    root.  A child hangs on its parent under their distance.
    """

    def __init__(self, group: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        self.roots = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[group] if len(group) else group
        items = np.flatnonzero(self.roots != np.arange(len(group)))
        at = self.roots[items]
        keys, children = [], []
        while len(items):
            key = at * 65 + np.bitwise_count(prints[items] ^ prints[at])
            found, first, back = np.unique(key, return_index=True, return_inverse=True)
            keys.append(found)
            children.append(items[first])
            at = items[first][back]
            below = at != items
            items, at = items[below], at[below]
        keys = np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64)
        order = keys.argsort()
        self.keys, self.children = keys[order], np.concatenate([*children, np.empty(0, np.int64)]).astype(np.int64)[order]

    def within(self, items: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (item, other) of one group with at most ``radius`` differing bits, others before items."""
        a, b = [], []
        at = self.roots[items]
        while len(items):
            distance = np.bitwise_count(self.prints[items] ^ self.prints[at]).astype(np.int64)
            near = (distance <= radius) & (at < items)
            a.append(items[near])
            b.append(at[near])
            low = np.searchsorted(self.keys, at * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, at * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            ends = np.cumsum(n)
            items = np.repeat(items, n)
            at = self.children[np.arange(len(items)) + np.repeat(low - ends + n, n)]
        return np.concatenate([*a, items]), np.concatenate([*b, items])


def join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest member's number) after joining the sets of each a and b."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up


def shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each shard, links that join the fingerprints within the radius: at most one a fingerprint."""
    for table in whole_groups(batches, ["mask", "part"]):
        mask, part, prints = (table.column(c).to_numpy() for c in ("mask", "part", "print"))
        group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])])
        forest, label = Forest(group, prints.view(np.uint64)), np.arange(len(prints))
        work = np.cumsum(np.bincount(group)[group]) // 400_000  # bounds the pairs under way at once
        for items in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(work)) + 1):
            label = join_sets(label, *forest.within(items, radius))
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[label[linked]])], ["a", "b"])


def _finer(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` shares of its free bits added; fewer if there are fewer free bits."""
    free = [i for i in range(64) if not mask >> i & 1]
    shares = [free[len(free) * k // parts : len(free) * (k + 1) // parts] for k in range(parts)]
    return [mask | sum(1 << i for i in share) for share in shares if share]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shards(prints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Fingerprints dealt out so that any two within ``radius`` bits share a shard.

    A shard holds fingerprints that agree on the bits of ``mask``.  One with over ``shard_rows`` is
    split by radius + 1 shares of its other bits: a pair within the radius agrees on one of them.  A
    shard whose free bits allow no more fingerprints than that is never split, so this ends.
    Columns: mask, part (the agreed bits) and print.
    """
    spark = prints.sparkSession
    ready, large = None, prints.select(F.lit(0).cast("long").alias("mask"), "print")
    masks = [0]
    while masks:
        finer = {m: _finer(m, radius + 1) for m in masks}
        table = F.broadcast(spark.createDataFrame([(_signed(m), [_signed(x) for x in f]) for m, f in finer.items()], "mask long, finer array<long>"))
        dealt = large.join(table, "mask").select(F.explode("finer").alias("mask"), "print").withColumn("part", F.expr("mask & print"))
        over = saved(dealt.groupBy("mask", "part").count().where(F.col("count") > shard_rows).select("mask", "part"), "simhash-shards")
        masks = sorted({m for f in finer.values() for m in f if 64 - m.bit_count() > shard_rows.bit_length() - 1})
        if over.isEmpty() or not masks:
            return dealt if ready is None else ready.union(dealt)
        small = dealt.join(over, ["mask", "part"], "left_anti")
        ready = small if ready is None else ready.union(small)
        deep = F.expr("64 - bit_count(mask)") <= shard_rows.bit_length() - 1
        ready = ready.union(dealt.join(over, ["mask", "part"], "left_semi").where(deep))
        large = saved(dealt.join(over, ["mask", "part"], "left_semi").where(~deep).select("mask", "print"), "simhash-large")


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id it is linked to, directly or over others.

    Documents link if their fingerprints differ in at most ``radius`` bits.  Needs ``doc_id`` and
    ``text``; of the other columns only those in ``carry`` are read, and returned as they are.  Null and empty texts have the fingerprint zero and link
    like any other; repeated rows are kept.  A row with a null doc_id links others, but gives no
    component its name; the component is null if it has no other row.  An empty table gives no rows.

    Equal fingerprints are collapsed first, so exact copies cost nothing beyond that.
    Columns: doc_id, ``carry``, print (64-bit, signed), component (the smallest fingerprint of the group)
    and component_id.
    """
    rows = saved(fingerprints(documents, shingle, carry), "simhash")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-prints")
    dealt = shards(prints, radius).repartition("mask", "part").sortWithinPartitions("mask", "part", "print")
    links = dealt.select("mask", "part", "print").mapInArrow(lambda batches: shard_links(batches, radius), "a long, b long")
    found = connected_components(links)
    groups = prints.join(found, prints["print"] == found["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "component").select("print", "component", "component_id")
    return rows.join(named, "print").select("doc_id", *carry, "print", "component", "component_id")
