"""Text quality by compression: is a text cheaper to store beside good or beside bad examples?

Two zstandard dictionaries are built from labelled text, one of each class, and every text is
compressed block by block with both.  A second pair does the same for the text's outline, where
letters stand for their kind, so that form counts even if no word is known.  Logistic regression on
the normalised size differences turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbook.llm.shared import saved, slices

BLOCK, LEVEL = 1024, 3
#: Small letters and bytes beyond ASCII become "a", capitals "A", digits "0"; other signs stay.
OUTLINE = bytes(
    ord("a") if b > 127 or 97 <= b <= 122 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (good and bad text, good and bad outline) and the calibration of their sizes."""

    dictionaries: tuple[bytes, bytes, bytes, bytes]
    mean: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``features``."""
        return 1 / (1 + np.exp(-np.clip(_terms((features - self.mean) / self.spread) @ np.array(self.weights), -50, 50)))


def _terms(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -6, 6)
    return np.hstack([np.ones((len(x), 1)), x, x * x])


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False))
    return out


def size_features(text: str, dictionaries: tuple[bytes, ...]) -> list[float]:
    """For text and outline: normalised size difference and the sizes per byte, over the whole text."""
    plain, out = text.encode(), []
    compressors = _compressors(dictionaries)
    for k, view in enumerate((plain, plain.translate(OUTLINE))):
        blocks = [view[i : i + BLOCK] for i in range(0, len(view), BLOCK)] or [b""]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in compressors[2 * k : 2 * k + 2])
        out += [(bad - good) / max(good, bad), good / (len(view) + 8), bad / (len(view) + 8)]
    return out


def _dictionary(texts: DataFrame, size: int, share: int = 600) -> bytes:
    """Cuttings of many texts, joined up to ``size`` bytes; only these reach the driver."""
    each = size // (share * max(1, texts.count())) + 1
    drawn = texts.select("text", F.explode(F.sequence(F.lit(1), F.lit(each))).alias("again")).select("text", F.xxhash64("text", "again").alias("drawn"))
    start = F.pmod("drawn", F.greatest(F.lit(1), F.length("text") - share + 1)) + 1
    cut = drawn.select("drawn", F.substring("text", start.cast("int"), F.lit(share)).alias("cut")).where("cut != ''")
    out = b"\n".join(r.cut.encode() for r in cut.orderBy("drawn", "cut").limit(size // 60).collect())
    return out[:size] or b"\n"


def _features(texts: DataFrame, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Size features of every text, worked out where the texts are."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [size_features(t, dictionaries) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["features"])

    return np.array(sorted(r.features for r in texts.select("text").mapInArrow(each, "features array<double>").collect()))


def train_quality_model(labelled: DataFrame, per_class: int = 3000, dictionary_size: int = 32768) -> QualityModel:
    """Learns from at most ``per_class`` texts of each class (columns: text, quality 0 or 1, and an ``order``
    column of numbers whose smallest are taken, so that the same rows always give the same model).

    Half of the texts build the dictionaries, the other half calibrates the sizes.  Classes keep their
    share of the labelled rows in the calibration, however many of each were taken.  Rows whose text or
    quality is null are left out; raises if a class has fewer than two texts.  The driver gets cuttings
    of texts and the sizes of the compressed ones, but no whole text.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("quality").isin(0, 1))
    share = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    parts, halves = [], []
    for quality in (1, 0):
        if share.get(quality, 0) < 2:
            raise ValueError(f"needs two labelled texts of quality {quality} at least, has {share.get(quality, 0)}")
        own = known.where(F.col("quality") == quality)
        # The last number to take is found first, so that other rows' texts are neither joined nor sorted.
        last = own.select("order").orderBy("order").limit(per_class).agg(F.max("order")).first()[0]
        taken = own.where(F.col("order") <= F.lit(last)).orderBy("order").limit(per_class).select("order", "text")
        turn = F.row_number().over(Window.orderBy("order", "text")) % 2  # over per_class rows at most
        halved = saved(taken.select("text", turn.alias("half")), "quality-examples")
        parts.append(_dictionary(halved.where("half = 1"), dictionary_size))
        halves.append(halved.where("half = 0"))
    dictionaries = tuple(parts + [d.translate(OUTLINE) for d in parts])

    found = [_features(half, dictionaries) for half in halves]
    x, sizes = np.concatenate(found), [len(f) for f in found]
    y = np.repeat([1.0, 0.0], sizes)
    weight = np.repeat([share[1] / sizes[0], share[0] / sizes[1]], sizes)
    weight /= weight.sum()
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    terms = _terms((x - mean) / spread)
    weights, ridge = np.zeros(terms.shape[1]), 0.3 / len(y) * np.eye(terms.shape[1])
    for _ in range(1000):  # Newton's method; ends far earlier
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -50, 50)))
        step = np.linalg.solve((terms.T * (weight * p * (1 - p))) @ terms + ridge, terms.T @ (weight * (p - y)) + ridge @ weights)
        weights -= step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            return QualityModel(dictionaries, tuple(mean.tolist()), tuple(spread.tolist()), tuple(weights.tolist()))
    raise RuntimeError("the calibration did not converge")


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str], score: str = "score") -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) to the columns ``keep``; every text is read whole.

    A null text counts as empty and gets the score of an empty text.  ``score`` is the new column's name and
    must not be in ``keep``; other columns, repeated rows and nulls don't matter.
    """
    rows = documents.select(*keep, *({"text"} - set(keep)))
    schema = documents.select(*keep).withColumn(score, F.lit(0.0)).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features = np.array([size_features(t or "", model.dictionaries) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(model.scores(features))], [*keep, score])

    return rows.mapInArrow(each, schema)
