"""Jobs over stored tables: each reads a table, applies one operator and returns compact results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbook.llm.centroids import cluster_vectors
from logbook.llm.decontaminate import contaminated
from logbook.llm.fill_middle import fill_in_middle, parts, restored
from logbook.llm.html_text import main_text
from logbook.llm.licenses import scan_licenses
from logbook.llm.mixing import mix_sources
from logbook.llm.nearest import nearest_neighbours
from logbook.llm.packing import pack_sequences
from logbook.llm.private_data import find_private_data
from logbook.llm.quality import QualityModel, score_quality, train_quality_model
from logbook.llm.shared import saved
from logbook.llm.simhash import near_duplicates
from logbook.llm.token_files import read_token_files, with_starts, write_token_files
from logbook.llm.tokens import token_pieces
from logbook.plans.workspace import new_run_dir
from logbook.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, number and checksum of each document's tokens, read back from the files written."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(), path)
    length = F.expr("length(ids) div 4").cast("long").alias("n_tokens")
    # Every file is read once; starts then come from these few columns.
    digests = saved(read_token_files(spark, path).select("file", "file_start", "doc_id", length, F.crc32("ids").alias("ids_crc32")), "token-digests")
    return with_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


HELD_OUT = "crc32(encode(cast(doc_id AS string), 'utf-8')) % 5 = 0"
GOOD_FROM = 0.3


def quality_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> QualityModel:
    """The quality model of the stored labels, without the fifth of ``documents`` that is held out."""
    documents = documents.select("doc_id", "text").where(f"NOT {HELD_OUT}")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return train_quality_model(documents.join(labels, "doc_id").withColumn("order", F.xxhash64("doc_id")))


def with_quality(spark: SparkSession, documents: DataFrame, data_dir: str, keep: list[str], score: str = "score") -> DataFrame:
    """The columns ``keep`` of ``documents`` with the score that a model of the stored labels gives; no documents need no model."""
    if documents.isEmpty():
        return documents.select(*keep, F.lit(0.0).alias(score))
    return score_quality(documents, quality_model(spark, documents, data_dir), keep, score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; those from 0.3 on are predicted good."""
    documents = read_table(spark, data_dir, "documents")
    return with_quality(spark, documents, data_dir, ["doc_id"]).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, word substitutions included."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document: by fixed phrases, and with those of near notices added.

    ``contained_labels`` names all notices whose words the document contains in one block, near or not.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents")).withColumn("near", F.filter("notices", lambda n: n["near"]))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("near.share"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _joined(F.col("places.label")).alias("base_labels"),
        _joined(F.concat("places.label", "near.label")).alias("labels"),
        score.alias("score"),
        _joined(F.col("notices.label")).alias("contained_labels"),
    )


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and checksum of what patterns find, and all spans."""
    found = find_private_data(read_table(spark, data_dir, "documents"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.array(*(F.lit(k) for k in ("email", "ip", "card", "phone", "secret")))
    order = F.transform(F.concat("base", "more"), lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    counts = [F.size(F.expr(f"filter(base, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.withColumn("spans", F.array_sort(order)).select(
        "doc_id", *counts, F.sha2(text(F.col("base")), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10).withColumn("rank", F.col("rank").cast("int"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector around 16 centroids, with checksums of the centroids."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of 150% of the corpus takes; sources weigh 3, 1 and 2 in turn."""
    documents = read_table(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = documents.select("source").distinct().withColumn("weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1))
    return mix_sources(documents, weights).select("doc_id", "size", "source_size", "target", "taken")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-middle training, with checksums of the new and the restored text."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    part = parts(F.col("text"), F.col("form"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        F.length(part["prefix"]).cast("long").alias("prefix_chars"),
        F.length(part["middle"]).cast("long").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


#: What fill_in_middle_documents returns, for DuckDB; restored_sha256 is that of the stored text.
FILL_IN_MIDDLE_SQL = """
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines,
           sha256('7:' || doc_id::VARCHAR) AS draw
    FROM documents
), drawn AS (
    SELECT doc_id, body, lines, len(lines) AS n,
           ('0x' || draw[1:8])::BIGINT % (len(lines) + 1) AS one,
           ('0x' || draw[9:16])::BIGINT % (len(lines) + 1) AS two,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN ('0x' || draw[25:32])::BIGINT % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM cut
), parts AS (
    SELECT doc_id, n, form, body,
           array_to_string(lines[1:least(one, two)], '') AS prefix,
           array_to_string(lines[least(one, two) + 1:greatest(one, two)], '') AS middle,
           array_to_string(lines[greatest(one, two) + 1:], '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN body
                        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts"""
