"""Conversations from messages that quote each other, rebuilt in reply order and without the quotes.

Quoted passages are hashed in a form that ignores wrapping, case and punctuation, and joined to the
messages that first said them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbook.llm.shared import saved, slices

QUOTED = re.compile(r"(?:[ \t]?>)+ ?")
#: The line that mail programs put before a quote.
ATTRIBUTION = re.compile(r"^.{0,200}\b(?:wrote|schrieb|écrit|escribió)\s*:\s*$")
SENTENCE_END = re.compile(r"(?<=[.!?…。])\s+")
WORDS = re.compile(r"\w+")
#: Lines and sentences with fewer words are said by too many to tell whose they are.
PART_WORDS = 4
SPANS = 256


def quote_levels(text: str) -> list[tuple[int, list[str]]]:
    """Passages of a message in order, with their quote level (0 for the author's own words).

    A passage is a run of lines of one level without a blank line.
    """
    out: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.split("\n"):
        marks = QUOTED.match(line)
        level, rest = (marks[0].count(">"), line[marks.end() :]) if marks else (0, line)
        if not rest.strip():
            fresh = True
            continue
        if level and out and out[-1][0] < level and ATTRIBUTION.match(out[-1][1][-1]):
            out[-1][1].pop()
            if not out[-1][1]:
                out.pop()
        if fresh or not out or out[-1][0] != level:
            out.append((level, []))
        out[-1][1].append(rest.rstrip())
        fresh = False
    return out


def _hash(words: list[str]) -> int:
    return xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63)


def passage_hashes(lines: list[str]) -> tuple[int | None, list[int]]:
    """Hash of a passage's letters and digits, null if it has none, and those of its lines and sentences.

    By the latter a shortened quote is known.  A passage is put into words once, sentence by sentence.
    """
    sentences = [WORDS.findall(s) for s in SENTENCE_END.split(" ".join(lines).casefold())]
    whole = [w for words in sentences for w in words]
    parts = [*(WORDS.findall(line.casefold()) for line in lines), *sentences] if len(lines) > 1 else sentences
    return _hash(whole) if whole else None, [_hash(words) for words in parts if PART_WORDS <= len(words) < len(whole)]


def message_hashes(passages: list[tuple[int, list[str]]]) -> tuple[list[int], list[dict]]:
    """Hashes of what a message says itself, and of what it quotes with their rank.

    The rank is twice the quote level, and one more for a part of a passage.
    """
    own: dict[int, None] = {}
    quoted: dict[int, int] = {}
    for level, lines in passages:
        whole, parts = passage_hashes(lines)
        for rank, h in [(2 * level, whole)] * (whole is not None) + [(2 * level + 1, h) for h in parts]:
            if level:
                quoted[h] = min(rank, quoted.get(h, rank))
            else:
                own[h] = None
    return list(own), [{"passage": h, "rank": rank} for h, rank in quoted.items()]


def span_starts(messages: DataFrame) -> list[float]:
    """Borders that cut the message_ids into up to SPANS spans of about as many messages each, however they are numbered."""
    ids = messages.select(F.col("message_id").cast("double").alias("id"))
    return sorted(set(ids.approxQuantile("id", [i / SPANS for i in range(1, SPANS)], 0.25 / SPANS)))


def read_messages(messages: DataFrame) -> DataFrame:
    """Each message's span of message_ids, own text without quotes, and hashes of what it says and quotes."""
    starts = span_starts(messages)
    hashes = pa.list_(pa.int64())
    quotes = pa.list_(pa.struct([("passage", pa.int64()), ("rank", pa.int32())]))
    schema = pa.schema([("message_id", pa.int64()), ("span", pa.int32()), ("text", pa.string()), ("own", hashes), ("quoted", quotes)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for message_id, text in zip(batch.column("message_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                passages = quote_levels(text or "")
                rows.append((message_id, bisect_right(starts, float(message_id)), "\n\n".join("\n".join(p) for n, p in passages if not n), *message_hashes(passages)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    rows = messages.where("message_id IS NOT NULL").select(F.col("message_id").cast("long").alias("message_id"), "text")
    return rows.mapInArrow(each, "message_id long, span int, text string, own array<long>, quoted array<struct<passage: long, rank: int>>")


def link_replies(read: DataFrame) -> DataFrame:
    """The message that each reply answers: the latest one before it whose own passage it quotes directly.

    If none is known, it is the latest one of which it quotes a line or sentence, and then the same for each
    deeper level, so a lost message or a shortened quote doesn't split a conversation.

    Passages are compared in spans of message_ids, and only the last use in a span is handed on, so a
    passage that very many messages share is spread over tasks and never paired with all its quotes.
    """
    said = read.select(F.explode("own").alias("passage"), "message_id", "span", F.lit(None).cast("int").alias("rank"))
    uses = said.union(read.select(F.explode("quoted").alias("q"), "message_id", "span").select("q.passage", "message_id", "span", "q.rank"))
    source = F.when(F.col("rank").isNull(), F.col("message_id"))
    before = Window.partitionBy("passage", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = uses.withColumn("near", F.max(source).over(before)).where("rank IS NOT NULL")
    spans = uses.groupBy("passage", "span").agg(F.max(source).alias("last"))
    earlier = Window.partitionBy("passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    far = spans.withColumn("far", F.max("last").over(earlier)).select("passage", "span", "far")
    linked = near.join(far, ["passage", "span"]).withColumn("parent_id", F.coalesce("near", "far")).where("parent_id IS NOT NULL")
    return linked.groupBy("message_id").agg(F.max(F.struct(-F.col("rank"), "parent_id"))["parent_id"].alias("parent_id"))


def first_messages(replies: DataFrame) -> DataFrame:
    """The message that each reply's conversation starts with: ``message_id, conversation_id``.

    ``replies`` has message_id and parent_id, an earlier message.  Every round doubles the distance that a
    reply looks back, so a chain of a thousand replies takes ten rounds, and replies that have reached a first
    message no longer take part.
    """
    answered = replies.select(F.col("message_id").alias("to"), F.lit(True).alias("open"))
    at = replies.select("message_id", F.col("parent_id").alias("to")).join(answered, "to", "left").select("message_id", "to", F.coalesce("open", F.lit(False)).alias("open"))
    at = saved(at, "reply-chains")
    while not at.where("open").isEmpty():
        further = at.select(F.col("message_id").alias("via"), F.col("to").alias("next"), F.col("open").alias("more"))
        moved = at.where("open").join(further, F.col("to") == F.col("via")).select("message_id", "next", "more")
        at = saved(at.where("NOT open").union(moved), "reply-chains")
    return at.select("message_id", F.col("to").alias("conversation_id"))


def quoted_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of messages that answer each other by quoting, without the quotes.

    Needs message_id, which grows with the time of sending, and text; other columns are not read.
    Lines that start with ``>`` are quotes, one level for each sign.  A message without a known quote
    starts a conversation of its own.  Null and empty texts are messages without words.  Rows with a
    null message_id are left out, and of rows with one message_id the one with the smallest text is kept.

    Columns: conversation_id (its first message), place (from 0; replies come after what they answer),
    message_id, parent_id and text.
    """
    read = saved(read_messages(messages.groupBy("message_id").agg(F.min("text").alias("text"))), "messages")
    replies = saved(link_replies(read), "replies")
    found = first_messages(replies)
    rows = read.select("message_id", "span", "text").join(replies, "message_id", "left").join(found, "message_id", "left")
    rows = rows.withColumn("conversation_id", F.coalesce("conversation_id", "message_id"))
    # Counted by spans, so that no task sorts a whole conversation.
    earlier = Window.partitionBy("conversation_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("conversation_id", "span").agg(F.count("*").alias("n"))
    before = counts.select("conversation_id", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("conversation_id", "span").orderBy("message_id")) - 1
    return rows.join(before, ["conversation_id", "span"]).select("conversation_id", place.cast("long").alias("place"), "message_id", "parent_id", "text")
