"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: a learned rotation turns them so that the signs of their
coordinates lose little, and several rotations make the code longer. A code is cut into
bytes, each with an index of its own. If two codes differ in at most r bits, some byte
differs in few, so looking up all byte values that near finds every code within r. Those
are ranked by the inner product of the original vectors.

The radius is chosen on the learning sample so that it holds nearly all true neighbours
there. A query with too few codes inside the radius is compared with all vectors instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlake.llm.workers import python_session
from plantlake.session import stored

SAMPLE = 8192
"""Vectors that the rotations and the radius are learned from."""
ROTATIONS = 2
RECALL = 0.97
"""Share of the sample's true neighbours that the radius must hold."""
BLOCK = 8192
"""Vectors, and queries, that one task compares at a time."""


@dataclass
class Codes:
    """``rotations`` turn centred vectors; codes within ``radius`` bits are candidates."""

    mean: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.mean) @ self.rotations > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _learn_rotation(vectors: np.ndarray, random: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """Iterative quantization: turn the vectors towards the corners their signs name."""
    turn, _ = np.linalg.qr(random.standard_normal((vectors.shape[1], vectors.shape[1])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ turn))
        turn = left @ right
    return turn


def fit_codes(sample: np.ndarray, k: int, seed: int = 5) -> Codes:
    """Learn rotations and the radius from at most SAMPLE vectors."""
    random = np.random.default_rng(seed)
    units = _unit(sample)
    mean = units.mean(axis=0)
    rotations = np.hstack([_learn_rotation(units - mean, random) for _ in range(ROTATIONS)])
    codes = Codes(mean, rotations, 8 * (-(-rotations.shape[1] // 8)))
    asked = random.permutation(len(sample))[:512]
    near = np.argsort(-(sample[asked] @ sample.T), axis=1)[:, 1 : k + 1]
    packed = codes.encode(units)
    if near.size:
        apart = np.bitwise_count(packed[asked][:, None, :] ^ packed[near]).sum(axis=2)
        codes.radius = int(np.quantile(apart, RECALL, method="higher"))
    return codes


def within_radius(queries: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """For one block of codes, which of them lie within ``radius`` bits of each query.

    With m bytes and radius r = a * m + b, a code within r has one of its first b + 1 bytes
    within a bits of the query's, or one of the others within a - 1.
    """
    m = codes.shape[1]
    each, rest = divmod(radius, m)
    values = np.arange(256, dtype=np.uint8)
    found = np.zeros((len(queries), len(codes)), dtype=bool)
    for byte in range(m):
        reach = each if byte <= rest else each - 1
        near = np.bitwise_count(queries[:, byte, None] ^ values) <= reach
        found |= near[:, codes[:, byte]]
    for query in range(len(queries)):
        at = np.flatnonzero(found[query])
        found[query, at] = np.bitwise_count(queries[query] ^ codes[at]).sum(axis=1) <= radius
    return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search(shared, k: int, everything: bool):
    def run(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not len(asked) or not len(block):
            return RESULT.empty_table()
        codes = shared.value
        queries, vectors = _matrix(asked.column("vector")), _matrix(block.column("vector"))
        query_ids, ids = asked.column("id").to_numpy(), block.column("id").to_numpy()
        packed = codes.encode(_unit(vectors))
        radius = 8 * packed.shape[1] if everything else codes.radius
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for at in range(0, len(queries), 256):
            near = within_radius(codes.encode(_unit(queries[at : at + 256])), packed, radius)
            for query, found in zip(range(at, len(queries)), near):
                candidates = np.flatnonzero(found & (ids != query_ids[query]))
                # summed in the order of the components, so that every task gets the same score
                scores = np.cumsum(vectors[candidates] * queries[query], axis=1)[:, -1]
                best = np.lexsort((ids[candidates], -scores))[:k]
                out.append((np.full(len(best), query_ids[query]), ids[candidates[best]], scores[best]))
        return pa.table([np.concatenate(each) for each in zip(*out)], schema=RESULT)

    return run


def _compare(queries: DataFrame, vectors: DataFrame, blocks: int, query_blocks: int, search) -> DataFrame:
    """Every block of queries meets every block of vectors once."""
    asked = queries.withColumns(
        {"q": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)).cast("int"), "b": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    stock = vectors.withColumns(
        {"b": F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int"), "q": F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))}
    )
    schema = "query_id bigint, vec_id bigint, score double"
    return asked.groupBy("q", "b").cogroup(stock.groupBy("q", "b")).applyInArrow(search, schema)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row that the SQL condition ``is_query`` names, its ``k`` nearest other rows.

    Near means a large inner product. Returns query_id, rank (from 1), vec_id and score;
    equal scores go to the smaller id, and a query has fewer rows only if there are fewer
    others. Rows whose id or vector is null, and vectors that are empty, zero or hold null
    or non-finite components, take no part, nor do those of a length other than the most
    frequent. Rows with equal ids are not each other's neighbours.
    """
    spark = python_session()
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col(id).isNotNull() & usable).select(
        F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.expr(is_query).alias("is_query")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    # the ids' hash decides the sample, so that it is the same however the rows are stored
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    shared = spark.sparkContext.broadcast(fit_codes(_matrix(sample.column(0)), k))
    queries = stored(rows.where("is_query").select("id", "vector"), "queries")
    stock = rows.select("id", "vector")
    blocks = -(-sizes["n"] // BLOCK)
    query_blocks = max(1, -(-queries.count() // BLOCK))
    near = stored(_compare(queries, stock, blocks, query_blocks, _search(shared, k, False)), "neighbours")
    enough = near.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    short = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    rest = _compare(short, stock, blocks, query_blocks, _search(shared, k, True))
    complete = near.join(enough, "query_id", "left_semi").union(rest)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = complete.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector (ids divisible by 20)."""
    return nearest_neighbours(embeddings, "vec_id % 20 = 0", k=20)
