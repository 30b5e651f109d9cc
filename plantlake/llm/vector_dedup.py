"""Near-duplicate vectors by spherical-cap filters.

Directions are drawn in two halves: any code of the first half with any code of the second
gives a filter direction, so a few thousand codes stand for millions of filters. Every
vector lists the filters whose cap it lies in. They are decoded from the best codes of each
half without visiting the others. The caps' size is set per vector, so that each lies in as
many. Two vectors at a small angle share some filter almost surely, others hardly ever.

Vectors that share a filter are compared in blocks. A pair that shares several is counted
at the first only, so links are summed without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.blocks import paired_blocks, whole_blocks
from plantlake.llm.components import connected_components
from plantlake.llm.words import mix
from plantlake.llm.workers import python_session
from plantlake.session import stored

TABLES, CAPS = 3, 10
"""Independent sets of filters, and caps per set that each vector lies in. At a cosine of
0.93 fewer than one pair in a thousand shares no filter; nearer pairs are missed less often."""
STRANGERS = 0.03
"""Vectors that would share a filter by chance if filters were used evenly; sets the number of codes."""
BLOCK_VECTORS = 1024
RANKS = np.array([(i, j) for i in range(CAPS) for j in range(CAPS) if (i + 1) * (j + 1) <= CAPS]).T
"""Ranks of the codes in both halves that can give one of the best directions."""


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Filters:
    """Random directions for vectors of one length; the same in every task."""

    def __init__(self, size: int, codes: int):
        random = np.random.default_rng([size, codes])
        self.turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(TABLES)]
        half = size // 2
        self.halves = [(random.standard_normal((half, codes)), random.standard_normal((size - half, codes))) for _ in range(TABLES)]
        self.codes = codes

    def decode(self, vectors: np.ndarray) -> np.ndarray:
        """The filters of each vector, one row of numbers per vector."""
        found = []
        for table, (turn, halves) in enumerate(zip(self.turns, self.halves)):
            turned = vectors @ turn
            half, k = len(halves[0]), min(CAPS, self.codes)
            best, scores = [], []
            for part, codes in zip((turned[:, :half], turned[:, half:]), halves):
                score = part @ codes
                top = np.argpartition(-score, k - 1, axis=1)[:, :k]
                score = np.take_along_axis(score, top, axis=1)
                order = np.argsort(-score, axis=1, kind="stable")
                best.append(np.take_along_axis(top, order, axis=1))
                scores.append(np.take_along_axis(score, order, axis=1))
            first, second = RANKS[:, (RANKS < k).all(axis=0)]
            total = scores[0][:, first] + scores[1][:, second]
            top = np.argpartition(-total, k - 1, axis=1)[:, :k]
            number = best[0][:, first] * self.codes + best[1][:, second]
            found.append(np.take_along_axis(number, top, axis=1) * TABLES + table)
        return np.concatenate(found, axis=1)


def _list_filters(codes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, Filters] = {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sizes = part.column("vector").value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    rows = part.filter(pa.array(sizes == size))
                    known = filters.setdefault(size, Filters(size, codes))
                    numbers = known.decode(unit_rows(rows.column("vector"))).astype(np.uint64)
                    # only vectors of one label and length are compared
                    group = rows.column("group").to_numpy().view(np.uint64)[:, None]
                    keys = mix(numbers + mix(group + np.uint64(size))).view(np.int64)
                    each = np.repeat(np.arange(len(rows)), keys.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), rows.column("id").take(pa.array(each))], ["key", "id"])

    return run


def _link(least_cosine: float):
    def groups(near: np.ndarray) -> np.ndarray:
        """The first row that each row reaches by links."""
        reached = np.full(len(near), -1)
        for start in range(len(near)):
            border = np.array([start]) if reached[start] < 0 else np.empty(0, dtype=int)
            while len(border):
                reached[border] = start
                border = np.flatnonzero(near[border].any(axis=0) & (reached < 0))
        return reached

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_blocks(batches):
            ids, copies, part = (table.column(name).to_numpy() for name in ("id", "copies", "part"))
            key, split = table.column("key").to_numpy(), table.column("first").to_numpy() != table.column("second").to_numpy()
            out = [np.empty((3, 0), dtype=np.int64)]
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                vectors = unit_rows(table.column("vector").slice(begin, end - begin))
                near = vectors @ vectors.T >= least_cosine
                np.fill_diagonal(near, False)
                if split[begin]:
                    near &= part[begin:end, None] != part[begin:end]
                rows = np.flatnonzero(near.any(axis=1))
                if not len(rows):
                    continue
                near = near[np.ix_(rows, rows)]
                shared = table.column("keys").slice(begin, end - begin).take(pa.array(rows)).combine_chunks()
                earlier, owner = shared.flatten().to_numpy(), np.repeat(np.arange(len(rows)), shared.value_lengths().to_numpy())
                names, place = np.unique(earlier, return_inverse=True)
                lies_in = np.zeros((len(rows), len(names)), dtype=np.float32)
                lies_in[owner, place] = 1
                lies_in = lies_in[:, (names < key[begin]) & (lies_in.sum(axis=0) > 1)]
                near &= lies_in @ lies_in.T == 0
                first = groups(near)
                out.append(np.stack([ids[begin + rows], near @ copies[begin + rows], ids[begin + rows[first]]]))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(out, axis=1)], ["id", "n_links", "to"])

    return run


def link_near_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of at least ``least_cosine``.

    ``vectors`` has vec_id, embedding and label. Returns one row per row: vec_id, n_links
    (other rows linked directly), component_id (the smallest vec_id reachable by links, its
    own included) and kept (whether it is that one). Vectors that are null, empty or zero,
    or hold null or non-finite components, and those without a label, link with nothing;
    nor do vectors of different lengths. Copies are compared once and all counted. Repeated
    rows are copies of each other.
    """
    python_session()
    usable = "label is not null and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) and exists(embedding, x -> x <> 0)"
    usable = F.coalesce(F.expr(usable), F.lit(False))
    copies = vectors.where(usable).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    distinct = stored(copies.withColumn("id", F.monotonically_increasing_id()), "vectors")
    codes = max(CAPS, int(np.ceil((distinct.count() * CAPS / STRANGERS) ** 0.5)))

    asked = distinct.select("id", F.xxhash64("label").alias("group"), F.col("embedding").alias("vector"))
    caps = stored(asked.mapInArrow(_list_filters(codes), "key bigint, id bigint").distinct(), "filters")
    shared = caps.join(caps.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key")
    keys = shared.groupBy("id").agg(F.collect_list("key").alias("keys"))
    told = distinct.select("id", "copies", F.col("embedding").alias("vector")).join(keys, "id").withColumn("key", F.explode("keys"))
    links = paired_blocks(told, "id", BLOCK_VECTORS).mapInArrow(_link(least_cosine), "id bigint, n_links bigint, to bigint")
    links = stored(links, "links")

    groups = connected_components(links.select("id", "to"))
    member = distinct.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    lowest = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    counted = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = member.join(lowest, "component").join(counted, "id", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    same = usable & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    rows = vectors.select("vec_id", "label", "embedding").join(found, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
