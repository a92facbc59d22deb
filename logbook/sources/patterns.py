"""Loaders for carrier and airport lists kept as text lines with loose quoting.

Texts are quoted but not escaped, so they may hold quotes and commas of their own.  Fields are told
apart by what stands between them: ``","`` between two quoted texts, a comma next to an unquoted one.
Of several places where a carrier line could be split, the last one counts.
Each file's first line is its header, whatever it says.  Any other line of another shape fails the job,
or is dropped with ``on_malformed='drop'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.functions.validity import keep_valid
from logbook.sources.text import blank_lines

AIRPORT_TEXTS = ["iata", "airport", "city", "state", "country"]

#: A text up to a quote that ends its field, or a text without quotes and commas.
LOOSE_FIELD = r'"(?:[^"]|"(?!,|\z))+"|[^",]+'


def _body_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` as ``value``, without the first of each file.

    Only Spark's CSV reader knows a file's first line by its place, so it reads each line as one field.
    It skips blank lines, which are added again, since they are malformed.
    """
    csv = spark.read.schema("value string").option("header", True).option("enforceSchema", True)
    whole = csv.option("sep", "\x01").option("quote", "").option("escape", "").option("lineSep", "\n").option("mode", "FAILFAST")
    return whole.csv(path).unionByName(blank_lines(spark, path, "\n"))


def _inside_quotes(text: Column) -> Column:
    """What stands between a text's first and last quote; null if it does not start and end with one."""
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
    return F.when(quoted, text.substr(F.lit(2), F.length(text) - 2))


def read_carriers_text(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Load the carrier list ``code, description`` from quoted lines, text kept as written.

    The description is what follows the last ``","`` of a line.
    """
    lines = _body_lines(spark, path).withColumn("inside", _inside_quotes(F.col("value")))
    valid = keep_valid(lines, F.col("inside").contains('","'), on_malformed, "carrier line", F.col("value"))
    inside, description = F.col("inside"), F.substring_index("inside", '","', -1)
    code = inside.substr(F.lit(1), F.length(inside) - F.length(description) - 3)
    return valid.select(code.alias("code"), description.alias("description"))


def read_airports_text(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Load the airport list from lines of five texts and two numbers; city and state may lack quotes.

    Columns: iata, airport, city, state, country, lat, long.
    """
    v = F.col("value")
    numbers = F.split(F.substring_index(v, ",", -2), ",")
    lines = _body_lines(spark, path).select(
        "value",
        v.substr(F.lit(1), F.length(v) - F.length(F.substring_index(v, ",", -2)) - 1).alias("texts"),
        F.get(numbers, F.lit(0)).try_cast("double").alias("lat"),
        F.get(numbers, F.lit(1)).try_cast("double").alias("long"),
    )
    quoted = F.split(_inside_quotes(F.col("texts")), '","', -1)
    loose = F.regexp_extract_all("texts", F.lit(LOOSE_FIELD), F.lit(0))
    outer = F.forall(F.array(*(F.get(loose, F.lit(i)) for i in (0, 1, 4))), lambda f: f.startswith('"'))
    complete = (F.size(loose) == 5) & (F.array_join(loose, ",") == F.col("texts")) & outer
    bare = F.transform(loose, lambda f: F.when(f.startswith('"'), f.substr(F.lit(2), F.length(f) - 2)).otherwise(f))
    fields = F.when(F.size(quoted) == 5, quoted).when(complete, bare)
    lines = lines.withColumn("fields", fields)
    ok = F.col("fields").isNotNull() & ~F.array_contains("fields", "") & F.col("lat").isNotNull() & F.col("long").isNotNull()
    valid = keep_valid(lines, ok, on_malformed, "airport line", v)
    return valid.select(*(F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(AIRPORT_TEXTS)), "lat", "long")
