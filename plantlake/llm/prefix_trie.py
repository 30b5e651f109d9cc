"""The tree of shared conversation beginnings, summed up by its Euler tour.

Every distinct sequence of first turns is a node. The tour enters each node, walks through
its children and leaves it again, so everything below a node lies between its two arcs, and
a subtree's sum is the difference of two running totals along the tour.

The tour is a linked list. To rank it without following it, arcs toss coins: an arc that
tossed heads takes in the next one if that tossed tails. A quarter of the list disappears in
every round. What is left after some rounds is short enough for one task; then the rounds
are undone, which gives every arc its running totals.

Turns of one conversation, children of one node and conversations that end at one node are
all put in order in slices, so none of them has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.llm.workers import python_session
from plantlake.session import stored

BORROWED = 6
"""A conversation borrows fewer turns than this."""
FAMILY = 100
"""So many consecutive ids borrow from the first of them."""
SLICE_BITS = 10
IN_ONE_TASK = 1 << 17
"""Arcs that one task may rank."""
TOTALS = ("leaves", "saved")
JOINED_BYTES = 1 << 16
"""About the longest text of ids that is handed to a digest at once."""


def _running(rows: DataFrame, key: str, at: str, **amounts: str) -> DataFrame:
    """Exclusive-or of each amount over the rows of a key up to each one, in order of ``at``."""
    sliced = rows.withColumn("slice", F.shiftright(at, SLICE_BITS))
    sums = sliced.groupBy(key, "slice").agg(*[F.bit_xor(c).alias(f"{c}_before") for c in amounts.values()])
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(key, "slice", *[F.coalesce(F.bit_xor(f"{c}_before").over(earlier), F.lit(0)).alias(f"{c}_before") for c in amounts.values()])
    inside = Window.partitionBy(key, "slice").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: F.bit_xor(c).over(inside).bitwiseXOR(F.col(f"{c}_before")) for name, c in amounts.items()}
    return sliced.join(before, [key, "slice"]).withColumns(totals).drop("slice", *[f"{c}_before" for c in amounts.values()])


def rebuild(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin with turns of the first of their family.

    Returns the turns (conv_id, at from 0, one, two: a 128-bit name of role and text, size:
    code points of the text, length: the conversation's turns) and one row per conversation
    (conv_id, length).
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = conversations.select("conv_id", F.shiftright("turn", SLICE_BITS).alias("slice"), "turn", role, text)
    in_order = Window.partitionBy("conv_id", "slice").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = rows.select(
        "conv_id",
        "slice",
        F.row_number().over(in_order).alias("row"),
        F.xxhash64("role", "text").alias("one"),
        F.xxhash64("text", "role", F.lit(1)).alias("two"),
        F.length("text").cast("bigint").alias("size"),
    )
    turns = stored(turns, "turns")
    slices = turns.groupBy("conv_id", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy(F.col("slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        F.col("conv_id").alias("id"), F.col("slice").alias("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    same = (F.col("conv_id") == F.col("id")) & F.col("slice").eqNullSafe(F.col("part"))
    own = turns.join(before, same).select("conv_id", (F.col("before") + F.col("row") - 1).alias("at"), "one", "two", "size")

    sizes = slices.groupBy("conv_id").agg(F.sum("n").alias("n"))
    sizes = sizes.withColumn("first", F.col("conv_id") - F.col("conv_id") % FAMILY)
    firsts = sizes.select(F.col("conv_id").alias("first"), F.col("n").alias("n_first"))
    wanted = F.crc32(F.col("conv_id").cast("string").cast("binary")) % BORROWED
    plan = sizes.join(firsts, "first", "left").withColumn("wanted", wanted)
    plan = plan.withColumn("borrowed", F.least("wanted", F.coalesce("n_first", F.lit(0))))
    length = F.col("borrowed") + F.greatest(F.col("n") - F.col("wanted"), F.lit(0))
    plan = stored(plan.select("conv_id", "first", "wanted", "borrowed", length.alias("length")), "conversations")

    heads = own.where((F.col("at") < BORROWED) & (F.col("conv_id") % FAMILY == 0)).withColumnRenamed("conv_id", "first")
    borrowed = plan.join(heads, "first").where("at < borrowed").select("conv_id", "at", "one", "two", "size", "length")
    kept = own.join(plan, "conv_id").where("at >= wanted")
    kept = kept.select("conv_id", (F.col("at") - F.col("wanted") + F.col("borrowed")).alias("at"), "one", "two", "size", "length")
    return borrowed.union(kept), plan.select("conv_id", "length")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive ids of a node as one text."""
    for batch in batches:
        one, two, ids = (column.to_numpy() for column in batch.columns)
        bounds = np.concatenate([[0], np.flatnonzero((np.diff(one) != 0) | (np.diff(two) != 0)) + 1, [len(ids)]])
        cuts = np.unique(np.concatenate([bounds, np.arange(0, len(ids), JOINED_BYTES // 20)]))
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts[:-1], cuts[1:])]
        columns = [pa.array(column[cuts[:-1]]) for column in (one, two, ids)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], ["one", "two", "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all texts of a node, which follow each other."""
    names = ["one", "two", "ends_sha256"]
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for one, two, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node == (one, two):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (one, two), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, digest.hexdigest())], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the ids (``conv_id``) that end at each node (``one``, ``two``), in ascending order."""
    key = ["one", "two"]
    ordered = ends.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    texts = ordered.mapInArrow(_join_ids, "one bigint, two bigint, first bigint, ids string")
    return texts.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(_digest, "one bigint, two bigint, ends_sha256 string")


def _rank_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running totals of a whole list before each arc."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return
    table = pa.Table.from_batches(found)
    arcs = table.column("arc").to_numpy()
    follows = {arc: at for at, arc in enumerate(arcs.tolist())}
    after = table.column("next").to_pylist()
    at = next(iter(follows.keys() - set(after)))
    order = []
    while at is not None:
        order.append(follows[at])
        at = after[order[-1]]
    amounts = [table.column(name).to_numpy()[order] for name in TOTALS]
    before = [pa.array(np.cumsum(amount) - amount) for amount in amounts]
    yield pa.RecordBatch.from_arrays([pa.array(arcs[order]), *before], ["arc", *TOTALS])


def rank_list(arcs: DataFrame, in_one_task: int = IN_ONE_TASK) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over all arcs before each one.

    ``arcs`` has arc, next (null at the end) and both amounts, and forms a single list.
    """
    now, rounds = stored(arcs, "arcs"), []
    while now.count() > in_one_task:
        tails = F.xxhash64("arc", F.lit(len(rounds))) % 2 == 0
        after = now.where(tails).select(*[F.col(c).alias(f"{c}_after") for c in now.columns])
        met = stored(now.where(~tails).join(after, F.col("next") == F.col("arc_after"), "full_outer"), "arcs")
        taken_in = met.where("arc is not null and arc_after is not null")
        rounds.append(taken_in.select(F.col("arc_after").alias("taken"), "arc", *[F.col(c).alias(f"{c}_own") for c in TOTALS]))
        sums = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_after", F.lit(0))).alias(c) for c in TOTALS]
        after_both = F.when(F.col("arc_after").isNull(), F.col("next")).otherwise(F.col("next_after"))
        now = met.select(F.coalesce("arc", "arc_after").alias("arc"), after_both.alias("next"), *sums)
    known = stored(now.repartition(1).mapInArrow(_rank_rest, "arc bigint, leaves bigint, saved bigint"), "totals")
    for taken in reversed(rounds):
        behind = taken.join(known, "arc").select("taken", *[F.col(c) + F.col(f"{c}_own") for c in TOTALS])
        known = stored(known.union(behind), "totals")
    return known


def _next_sibling(nodes: DataFrame) -> DataFrame:
    """Each node with ``sibling``, its parent's next child in order of conv_id."""
    sliced = nodes.withColumn("slice", F.shiftright("conv_id", SLICE_BITS))
    first = sliced.groupBy("parent", "slice").agg(F.min_by("node", "conv_id").alias("opening"))
    later = F.lead("opening").over(Window.partitionBy("parent").orderBy("slice"))
    inside = F.lead("node").over(Window.partitionBy("parent", "slice").orderBy("conv_id"))
    joined = sliced.withColumn("inside", inside).join(first.select("parent", "slice", later.alias("later")), ["parent", "slice"])
    return joined.withColumn("sibling", F.coalesce("inside", "later")).drop("slice", "inside", "later")


def _arc(node: str, leaving: bool) -> Column:
    return F.col(node) * 2 + int(leaving)


def share_prefixes(conversations: DataFrame, in_one_task: int = IN_ONE_TASK) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``conversations`` has conv_id, turn, role and text. Turns are taken in order of turn
    (null first), then role and text; null roles and texts are empty, and a repeated row is
    a turn of its own. Returns conv_id (the smallest member), depth, parent_conv_id (null for
    the textless root), n_convs, n_children, n_leaves and saved_tokens (code points that
    members need not repeat) of the subtree, and ends_sha256 (digest of the members that end
    here). Without conversations there is no root.
    """
    python_session()
    turns, lengths = rebuild(conversations)
    turns = turns.withColumns({"a": F.xxhash64("at", "one", "two"), "b": F.xxhash64("two", "one", "at")})
    # a beginning is named by all its turns and their places
    begun = stored(_running(turns, "conv_id", "at", name_a="a", name_b="b"), "beginnings")
    parent = [F.col("name_a").bitwiseXOR(F.col("a")).alias("up_a"), F.col("name_b").bitwiseXOR(F.col("b")).alias("up_b")]
    grown = begun.groupBy("name_a", "name_b", (F.col("at") + 1).alias("depth"), *parent).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size")
    )
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = root.select(
        zero.alias("name_a"), zero.alias("name_b"), zero.alias("depth"), none.alias("up_a"), none.alias("up_b"), "conv_id", "n_convs", zero.alias("size")
    )
    nodes = stored(grown.union(root).withColumn("node", F.monotonically_increasing_id()), "nodes")

    above = nodes.select(
        F.col("name_a").alias("up_a"), F.col("name_b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    nodes = stored(nodes.join(above, ["up_a", "up_b"], "left").drop("up_a", "up_b"), "nodes")
    children = nodes.where("parent is not null")
    counted = children.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.min_by("node", "conv_id").alias("child"))
    siblings = _next_sibling(children.select("node", "parent", "conv_id")).select("node", "sibling")
    nodes = nodes.join(counted, "node", "left").join(siblings, "node", "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint")), "tree")

    enter = F.struct(
        _arc("node", False).alias("arc"),
        F.coalesce(_arc("child", False), _arc("node", True)).alias("next"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    leave = F.struct(
        _arc("node", True).alias("arc"), F.coalesce(_arc("sibling", False), _arc("parent", True)).alias("next"), zero.alias("leaves"), zero.alias("saved")
    )
    totals = rank_list(nodes.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.*"), in_one_task)
    # a subtree is what the tour passes between entering and leaving its top
    between = [F.sum(F.when(F.col("arc") % 2 == 1, F.col(c)).otherwise(-F.col(c))).alias(c) for c in TOTALS]
    sums = totals.groupBy(F.shiftright("arc", 1).alias("node")).agg(*between)

    ends = begun.where(F.col("at") + 1 == F.col("length")).select(F.col("name_a").alias("one"), F.col("name_b").alias("two"), "conv_id")
    ends = ends.union(lengths.where("length = 0").select(zero, zero, "conv_id"))
    digests = end_digests(ends).withColumnsRenamed({"one": "name_a", "two": "name_b"})
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(sums, "node")
        .join(digests, ["name_a", "name_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )
