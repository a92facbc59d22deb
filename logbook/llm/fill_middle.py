"""Fill-in-middle training texts: a span of whole lines moves to the end, where a model learns to fill it in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its end, or the rest of a text whose last line has none.
LINE = r"[^\n]*\n|[^\n]+"
MARKS = r"<[PSM]>"


def _draws(seed: int, doc_id: Column) -> list[Column]:
    """Four whole numbers below 2^32 that follow from the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def parts(text: Column, form: Column) -> dict[str, Column]:
    """Prefix, middle and suffix of a transformed text; null for texts in plain form."""
    cut = F.when(form != "plain", F.split(text, MARKS, 4))
    first, second, third = (F.get(cut, F.lit(i)) for i in (1, 2, 3))
    return {
        "prefix": F.when(form == "psm", first).otherwise(second),
        "middle": third,
        "suffix": F.when(form == "psm", second).otherwise(first),
    }


def restored(text: Column, form: Column) -> Column:
    """The original text of a transformed one."""
    part = parts(text, form)
    return F.when(form == "plain", text).otherwise(F.concat(part["prefix"], part["middle"], part["suffix"]))


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cuts every text of ``documents`` between lines into prefix, middle and suffix and puts the middle last.

    ``percent`` of the documents are cut; of those, ``suffix_first`` per cent take the form spm,
    ``<S>suffix<P>prefix<M>middle``, and the others psm, ``<P>prefix<S>suffix<M>middle``.  Which they are and
    where they are cut follows from ``seed`` and doc_id, so reruns agree; any part may be empty.  Empty and
    null texts and those that hold one of the marks already stay as they are, in form plain.  A null doc_id
    counts as one more id; rows that share an id share their draws.  Other columns are not read.

    A counted pattern for each row takes prefix and middle as so many lines, so one match cuts the text.
    The counts are possessive: lines matched once are not tried again, however many there are.
    Columns: doc_id, n (lines), form and text.
    """
    text, n = F.col("text"), F.col("n")
    one, two, cut, order = _draws(seed, F.col("doc_id"))
    lines = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n")
    )
    plain = (text == "") | text.rlike(MARKS) | (cut % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    start, end = F.least(one % (n + 1), two % (n + 1)), F.greatest(one % (n + 1), two % (n + 1))
    pattern = F.concat(F.lit(rf"(?s)\A((?:{LINE}){{"), start, F.lit(rf"}}+)((?:{LINE}){{"), end - start, F.lit("}+)(.*)"))
    planned = lines.select("*", form.alias("form"), pattern.alias("pattern"))
    moved = F.regexp_replace(text, F.col("pattern"), F.when(F.col("form") == "spm", "<S>$3<P>$1<M>$2").otherwise("<P>$1<S>$3<M>$2"))
    return planned.select("doc_id", "n", "form", F.when(F.col("form") == "plain", text).otherwise(moved).alias("text"))
