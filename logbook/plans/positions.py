"""Which log file positions are stored already, by hash buckets of the file name.

Looking up the lines of some files reads the buckets of these files only, so the cost of taking in new
lines does not grow with the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["file_name", "line_no"]
BUCKET = "_bucket"
FILE_BUCKETS = 256
#: Lines of a file that one task writes.
LINES_PER_TASK = 5_000_000
SCHEMA = f"file_name string, line_no long, {BUCKET} int"


def file_bucket() -> Column:
    """The hash bucket of a row's file name."""
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")


def unseen(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` whose position is not in ``stored``, a table partitioned by bucket.

    Only partitions of the buckets in ``rows`` are read, and only the key columns; at most 256 bucket numbers
    reach the driver for that.  ``rows`` is read twice and has a bucket column.
    """
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    seen = stored.where(F.col(BUCKET).isin(touched)).select(*POSITION)
    return rows.join(seen, POSITION, "left_anti")


def write_by_bucket(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Writes rows by bucket: one writer for each, but several for a file with very many lines."""
    spread = rows.repartition(BUCKET, F.floor(F.col("line_no") / LINES_PER_TASK))
    spread.write.mode(mode).partitionBy(BUCKET).parquet(path)


def missing_path(error: Exception) -> bool:
    """Whether a table could not be read because nothing is stored there yet."""
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


class PositionIndex:
    """The positions held by other tables, kept beside them under ``path`` by one writer at a time.

    The index is marked as open while an increment is being stored, and as whole again once it has the
    increment's positions too.  If a writer finds it open, the one before stopped halfway, and the index is built
    anew from the tables.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.table, self.state = spark, f"{path}/table", f"{path}/state"

    def mark(self, whole: bool) -> None:
        """Replaces the mark.  Without one, as after a crash in between, the index counts as open."""
        self.spark.range(1).select(F.lit(whole).alias("whole")).write.mode("overwrite").parquet(self.state)

    def is_whole(self) -> bool:
        """Whether the last increment that began has also ended."""
        try:
            return not self.spark.read.schema("whole boolean").parquet(self.state).where("whole").isEmpty()
        except Exception as error:
            if missing_path(error):
                return False
            raise

    def begin(self, held: list[DataFrame]) -> None:
        """Makes sure that the index covers the tables ``held``, and opens it for an increment."""
        if not self.is_whole():
            rows = self.spark.createDataFrame([], SCHEMA)
            for table in held:
                rows = rows.unionByName(table.select(*POSITION).withColumn(BUCKET, file_bucket()))
            write_by_bucket(rows, self.table, "overwrite")
        self.mark(whole=False)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose position is not in the index yet."""
        return unseen(rows, self.spark.read.schema(SCHEMA).parquet(self.table))

    def end(self, rows: DataFrame) -> None:
        """Adds the positions of the increment's rows, which are stored by now."""
        write_by_bucket(rows.select(*POSITION, BUCKET), self.table)
        self.mark(whole=True)
