"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps, with their columns; the last
returns the token sequences.  Between stages the documents are written as Parquet, so a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.llm.decontaminate import contaminated
from logbook.llm.jobs import GOOD_FROM, tokenizer_file, with_quality
from logbook.llm.packing import pack_sequences
from logbook.llm.private_data import mask_private_data
from logbook.llm.shared import saved
from logbook.llm.simhash import near_duplicates
from logbook.llm.tokens import token_pieces
from logbook.sources.tables import read_table


def _with_row(docs: DataFrame) -> DataFrame:
    """Adds a key of id and text, since an id alone may be null or repeated; 128 bits tell any number of rows apart."""
    return docs.withColumn("__row", F.struct(*(F.xxhash64(F.lit(seed), "doc_id", "text").alias(f"part{seed}") for seed in (1, 2))))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = with_quality(spark, docs, sf_dir, docs.columns, "__score")
    return scored.where(F.col("__score") >= GOOD_FROM).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates (4-word shingles, 4 bits)."""
    marked = _with_row(docs)
    found = near_duplicates(marked, shingle=4, radius=4, carry=("__row",))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    chosen = found.groupBy("component").agg(first.alias("first")).select(F.col("first.__row").alias("__row"))
    return marked.join(chosen, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    marked = _with_row(docs)
    found = contaminated(marked, read_table(spark, sf_dir, "benchmark"), ["__row"])
    return marked.join(found.select("__row").distinct(), "__row", "left_anti").drop("__row")


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences of 2048 tokens."""
    return pack_sequences(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("private_data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
