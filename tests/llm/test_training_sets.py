"""Clusters, source mixes and fill-in-middle texts, each against a plain version."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from logbook.llm import jobs
from logbook.llm.centroids import candidates, cluster_vectors, hilbert_keys
from logbook.llm.fill_middle import fill_in_middle, restored
from logbook.llm.mixing import mix_sources, mixed_texts
from tests.compare import normalized
from tests.conftest import data_root


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = [k.tobytes() for k in hilbert_keys(points, bits)]
    assert len(set(keys)) == len(points)
    path = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_clusters(rows, k, rounds, length):
    """Clusters of (vec_id, whole-number vector) rows, one vector and one centroid at a time."""

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(near(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(v[j] for v in own) // len(own) for j in range(length)]
    return sorted((i, near(v)[1], near(v)[0], centroids[near(v)[1]]) for i, v in rows)


@pytest.mark.parametrize("spread", [0.3, 3e4])
def test_clusters_equal_a_plain_version(spark, spread):
    rng = random.Random(3)
    middles = [[rng.uniform(-spread, spread) for _ in range(6)] for _ in range(9)]
    rows = [(i, [m + rng.gauss(0, spread / 8) for m in rng.choice(middles)]) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]  # one very common vector
    odd = [(2000, None), (2001, [0.5] * 5), (2002, [None] * 6), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, key int")
    found = cluster_vectors(table.repartition(5), k=7, rounds=3, length=6).collect()
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == plain_clusters(whole, 7, 3, 6)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for c in {r.cluster for r in found}:
        assert {r.cluster_inertia for r in found if r.cluster == c} == {sum(r.distance for r in found if r.cluster == c)}


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found = cluster_vectors(table, length=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(table.limit(0), length=2).count() == 0
    with pytest.raises(ValueError, match="too far apart"):
        cluster_vectors(spark.createDataFrame([(1, [1e30]), (2, [0.0])], "vec_id long, embedding array<double>"), length=1)


def test_boxes_rule_centroids_out_but_never_the_nearest():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-50, 50, (16, 8))
    ruled_out = 0
    for _ in range(200):
        block = centroids[rng.integers(16)] + rng.integers(-9, 9, (20, 8))
        near = candidates(block.min(axis=0), block.max(axis=0), centroids)
        distances = ((block[:, None] - centroids) ** 2).sum(axis=2)
        ties = np.flatnonzero((distances == distances.min(axis=1)[:, None]).any(axis=0))
        assert set(ties) <= set(near)
        ruled_out += 16 - len(near)
    assert ruled_out > 200


def texts_of(rng, count, source, longest=200):
    """Made-up documents of one source."""
    return [(f"{source}-{i}", source, "  ".join("w%d" % rng.randint(0, 99) for _ in range(rng.randint(0, longest)))) for i in range(count)]


def plain_targets(sizes, weights, share, epochs):
    """Water-filling one source at a time, in fractions of whole numbers."""
    held, budget = set(), share * sum(sizes.values())
    while True:
        left = budget - sum(epochs * sizes[s] for s in held)
        total = sum(w for s, w in weights.items() if s not in held)
        over = {s for s in weights if s not in held and left * weights[s] > epochs * sizes[s] * total}
        if not over:
            return {s: epochs * sizes[s] if s in held else left * weights[s] / total for s in weights}
        held |= over


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [*texts_of(rng, 9000, "hot", 30), *texts_of(rng, 40, "a"), *texts_of(rng, 300, "b"), *texts_of(rng, 60, None), *texts_of(rng, 1, "one", 900)]
    rows += [("none", "blank", None), ("none", "blank", " \n"), (None, "hot", "x y"), (None, "hot", "x y")]
    documents = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "doc_id string, source string, text string, size int, target double").repartition(7)
    weights = {"hot": 1, "a": 5, "b": 9, None: 2, "one": 3, "blank": 4}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mix_sources(documents, table, carry=("text",)).cache()
    mix = found.collect()
    assert sorted((r.doc_id or "", r.size) for r in mix) == sorted((i or "", len((t or "").split())) for i, _, t in rows)
    sizes = {s: sum(len((t or "").split()) for _, source, t in rows if source == s) for s in weights}
    expected = plain_targets(sizes, weights, 1.5, 2)
    assert max(expected.values()) < 2 * sizes["hot"] and sum(expected.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in weights:
        own = [r for r in mix if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]} and {round(r.target, 3) for r in own} == {round(expected[s], 3)}
        assert abs(sum(r.taken for r in own) - expected[s]) <= 0.5
        assert all(expected[s] // max(sizes[s], 1) * r.size <= r.taken <= 2 * r.size for r in own)
        assert sum(0 < r.taken % max(r.size, 1) for r in own) <= 1
    again = mix_sources(documents.repartition(3, "source"), table).select("doc_id", "taken").collect()
    assert sorted((r.doc_id or "", r.taken) for r in again) == sorted((r.doc_id or "", r.taken) for r in mix)
    words = mixed_texts(found).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("words"))
    assert {r.doc_id: r.words for r in words.where("doc_id is not null").collect()} == {r.doc_id: r.taken for r in mix if r.taken and r.doc_id}
    found.unpersist()


def test_mix_of_unweighted_and_empty_sources(spark):
    documents = spark.createDataFrame([(1, "a", "x y"), (2, "b", "z")], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1), ("c", 5)], "source string, weight int")
    assert sorted((r.doc_id, r.target, r.taken) for r in mix_sources(documents, weights).collect()) == [(1, 4.0, 4), (2, 0.0, 0)]
    assert mix_sources(documents.limit(0), weights).count() == 0
    assert {r.taken for r in mix_sources(documents, weights.limit(0)).collect()} == {0}


def plain_cut(doc_id, text):
    """Form, line count and transformed text, cut line by line."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return "plain", len(lines), text
    if order % 100 < 50:
        return "spm", len(lines), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(lines), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_a_plain_version(documents, odd_rows):
    rng = random.Random(6)
    pieces = ["\n", "\r\n", "a b", "é漢😀", "<", "<S", "M>", "$1", "\\", " "]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 30)))) for i in range(10, 400)]
    rows += [(400, "x <M> y"), (401, "line\n" * 300_000), (402, "\n"), *odd_rows]
    found = fill_in_middle(documents(rows))
    got = found.withColumn("restored", restored(F.col("text"), F.col("form"))).collect()
    def key(i):
        return "" if i is None else str(i)

    expected = sorted((key(i), t or "", *plain_cut(key(i), t or "")) for i, t in rows)
    assert sorted((key(r.doc_id), r.restored, r.form, r.n, r.text) for r in got) == expected
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents(rows).limit(0)).count() == 0
    assert {r.form for r in fill_in_middle(documents(rows[:50]), percent=0).collect()} == {"plain"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fill_in_middle_equals_its_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    expected = duckdb.sql(jobs.FILL_IN_MIDDLE_SQL.replace("FROM documents", f"FROM '{path}/documents.parquet'")).fetchall()
    assert normalized(map(tuple, jobs.fill_in_middle_documents(spark, path).collect())) == normalized(expected)
