"""Packs token sequences into as few fixed-size training sequences as possible (minimum bin slack).

Only lengths decide a packing, and there are at most as many lengths as a sequence has places.  So
one small histogram describes the whole corpus: the packing is planned on it, one filling at a time,
and Spark then deals the rows out to the planned places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbook.llm.shared import saved

SLOT_SCHEMA = "length long, from_rank long, to_rank long, copies long, first_sequence long, first_offset long"


def fullest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length fill one sequence best, the longest item among them.

    Subset sums are a bitset in one integer: bit ``s`` is set if some choice of the lengths tried so
    far adds up to ``s``.  Lengths are tried from long to short, so short ones are kept for later gaps.
    """
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, step = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(step, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & limit
            left, step = left - take, step * 2
        if reached >> room & 1:
            break
    filling, total = {longest: 1}, reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            filling[length] = filling.get(length, 0) + take
            total -= length * take
    return filling


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how many sequences take each, until nothing is left.

    The fullest filling stays the fullest for as long as the remaining items allow it, so it is taken
    that many times at once.  The work depends on the number of lengths, not of items.
    """
    left, plan = {k: v for k, v in counts.items() if v > 0}, []
    while left:
        filling = fullest_filling(left, capacity)
        times = min(left[x] // n for x, n in filling.items())
        plan.append((filling, times))
        for x, n in filling.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
    return plan


def slots(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks (from 0) go to which sequences and offsets."""
    used: dict[int, int] = {}
    out, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length, copies in filling.items():
            start = used.get(length, 0)
            used[length] = start + copies * times
            out.append((length, start, used[length] - 1, copies, sequence, offset))
            offset += length * copies
        sequence += times
    return out


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Rows of one sequence lie behind one another from offset 0 without gaps.  All other columns are
    carried along, repeated rows and nulls in them included; input columns named like the two new
    ones are replaced.  A length that is null or out of range fails the job, and an empty table gives
    an empty one.  Of equal lengths any may take any place.

    The rows are written once, since their order must hold between the counting and the dealing.
    """
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    fits = F.col("length").between(1, capacity)
    checked = F.when(fits, F.col("length")).otherwise(F.raise_error(F.lit(f"length must be 1 to {capacity}")).cast("long"))
    rows = saved(
        pieces.select(*(F.col(f"`{c}`") for c in own), checked.alias("__length"), F.monotonically_increasing_id().alias("__row")), "packing"
    ).withColumn("__task", F.shiftright("__row", 33))

    counts = rows.groupBy("__task", "__length").agg(F.count("*").alias("n"))
    counts = saved(counts, "packing-counts")
    totals = counts.groupBy("__length").agg(F.sum("n").alias("n")).collect()  # at most `capacity` rows
    places = F.broadcast(spark.createDataFrame(slots(plan_fillings({r[0]: r[1] for r in totals}, capacity)), SLOT_SCHEMA))

    earlier = Window.partitionBy("__length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__task", "__length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__task", "__length").orderBy("__row")
    ranked = rows.withColumn("__nth", F.row_number().over(within) - 1).join(before, ["__task", "__length"])
    ranked = ranked.withColumn("__rank", F.col("__before") + F.col("__nth"))
    placed = ranked.join(places.withColumnRenamed("length", "__slot"), (F.col("__length") == F.col("__slot")) & F.col("__rank").between(F.col("from_rank"), F.col("to_rank")))
    nth = F.col("__rank") - F.col("from_rank")
    return placed.select(
        *(ranked[f"`{c}`"] for c in own),
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("__length")).cast("long").alias("offset"),
    )
