"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, up to three times over. A document
finishes at the words its source has queued so far divided by the source's target. Taking
documents in order of finish time until the budget is used gives every source its share
at any point of the mix.

Running totals over a whole source, or over the whole mix, would run in one task. They
are taken in two steps instead: sums of many small slices of the order, then totals
inside each slice. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.session import stored

MAX_REPEATS = 3
SLICES = 1024
"""Slices of each source's order, and of the mix's finish times."""


def word_count(text: str | Column) -> Column:
    """Words of a text; a null text has none."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\x20\\x09-\\x0D]+", "x")
    return F.length(F.translate(words, " \t\n\x0b\f\r", "")).cast("bigint")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give.

    ``sizes`` has source, source_size. Sources in code-point order, null last, weigh 1, 2,
    3 and so on again, and share the total of all sizes. No target exceeds ``max_repeats``
    times its source's size; the excess is shared among the others by weight until no
    target does. That level is found at once: sources are capped in order of the share
    per weight at which they reach their limit.
    """
    everything = Window.orderBy(F.lit(1))
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "limit", F.col("source_size") * max_repeats
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    capped = weighed.withColumns(
        {
            "total": F.sum("source_size").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "taken_before": F.coalesce(F.sum("limit").over(before), F.lit(0)),
            "weight_left": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
        }
    ).withColumn("level", (F.col("total") - F.col("taken_before")) / F.col("weight_left"))
    # the first source that stays below its limit sets the level for all after it
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
    return capped.select("source", "source_size", F.coalesce(level * F.col("weight"), F.col("limit")).cast("double").alias("target"))


def _running(rows: DataFrame, keys: list[str], slice_by: Column, order: list[str], amount: str, name: str) -> DataFrame:
    """Sum of ``amount`` over all rows up to each one, in the order of slices and ``order``."""
    sliced = rows.withColumn("slice", slice_by)
    sums = sliced.groupBy(*keys, "slice").agg(F.sum(amount).alias("in_slice"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(before, [*keys, "slice"])
        .withColumn(name, F.col("before") + F.sum(amount).over(inside))
        .drop("slice", "before")
    )


def mix_sources(documents: DataFrame, seed: int = 11, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, version (a hash of the text), size, source_size, target and taken
    (size times the rounds in which it is taken) for every row. The same rows give the
    same mix however they are partitioned. Documents without words are never taken; a
    null source is a source; repeated rows are documents of their own.
    """
    rows = documents.select("doc_id", "source", F.xxhash64("text").alias("version"), word_count("text").alias("size"))
    queue = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    rows = rows.withColumns({"row": F.monotonically_increasing_id(), "queue": queue})
    rows = stored(rows.withColumn("shuffled", F.xxhash64("doc_id", "version", F.lit(seed))), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, max_repeats).select(queue.alias("queue"), "source_size", "target")
    budget = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    order = ["shuffled", "doc_id", "version", "row"]
    waiting = rows.where("size > 0").select("queue", "size", *order)
    queued = _running(waiting, ["queue"], F.shiftrightunsigned("shuffled", 54), order, "size", "queued")
    # in every round a source offers all its documents again, behind those of earlier rounds
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    turns = queued.join(targets, "queue").withColumn("round", F.explode(rounds))
    ends = F.col("queued") + F.col("round") * F.col("source_size")
    # a source has its target at finish time 1; only a document that begins before can count
    turns = turns.where(ends - F.col("size") < F.col("target")).withColumn("finish", ends / F.col("target"))
    slot = F.least(F.floor(F.col("finish") * SLICES), F.lit(SLICES)).cast("int")
    turns = turns.select("size", "finish", "queue", *order)
    mixed = _running(turns, [], slot, ["finish", "queue", *order], "size", "mixed")
    taken = mixed.where(F.col("mixed") - F.col("size") / 2 <= budget).groupBy("row").agg(F.sum("size").alias("taken"))
    return (
        rows.join(taken, "row", "left")
        .join(targets, "queue")
        .select("doc_id", "version", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"))
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it.

    Rows equal in doc_id and text count as one document's copies, of which one row is used.
    """
    version = "__mix_version"
    rounds = F.sum((F.col("taken") / F.col("size")).cast("int"))
    taken = mix_sources(documents).where("taken > 0").groupBy(F.col("doc_id").alias("__mix_id"), F.col("version").alias(version))
    taken = taken.agg(rounds.alias("__mix_rounds"))
    rows = documents.withColumn(version, F.xxhash64("text")).dropDuplicates(["doc_id", version])
    same = F.col("doc_id").eqNullSafe(F.col("__mix_id")) & (rows[version] == taken[version])
    often = F.explode(F.sequence(F.lit(1), F.col("__mix_rounds").cast("int")))
    return rows.join(taken, same).select(*documents.columns, often.alias("__round")).drop("__round")


def mix_to_targets(documents: DataFrame) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    return mix_sources(documents).drop("version")
