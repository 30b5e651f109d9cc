"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's
shingles. To find fingerprints at most two bits apart, every bit position gets one of the
seven non-zero 3-bit codes, and each of seven tables keeps the positions whose code has
odd overlap with the table's own code. Any two positions are both left out by some table,
so every pair within two bits falls into one bucket of some table.

Fingerprints alone in all their buckets are done. The others are linked without comparing
pairs: two of them are at most two bits apart exactly if some value is at most one bit
from both. Each fingerprint therefore names itself and its one-bit neighbours among the
positions its table left out. At most 65 fingerprints can name the same value, so no group
grows with the number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.components import connected_components
from plantlake.llm.words import find_words, pieces
from plantlake.llm.workers import python_session
from plantlake.session import stored

HASH_SEED = 42


def shingle_hashes(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of ``width`` lower-cased words joined by a space, and the
    rows' bounds among them. A text with fewer words is one shingle, one without none."""
    words = find_words(column)
    data = words.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    counts = words.counts
    first = words.rows[:-1][counts > 0]
    later = np.ones(len(words.starts), dtype=bool)
    later[first] = False
    keep = np.zeros(len(data) + 1, dtype=np.int8)
    keep[words.starts] += 1
    np.add.at(keep, words.ends, -1)
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    spaces = words.starts[later] - 1
    keep[spaces] = True
    data[spaces] = 0x20
    moved = np.concatenate([[0], np.cumsum(keep)])
    starts, ends = moved[words.starts], moved[words.ends]
    n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1], n) + np.repeat(words.rows[:-1], n)
    end = np.minimum(begin + width, np.repeat(words.rows[1:], n)) - 1
    text, digest = data[keep].tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], HASH_SEED) for a, b in zip(starts[begin].tolist(), ends[end].tolist())]
    return np.array(hashes, dtype=np.uint64), bounds


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each range the value whose bits are set in over half of its hashes."""
    sizes = np.diff(bounds).astype(np.uint64)
    # several bit counts share one 64-bit sum, each in a lane wide enough for the longest range
    lane = 16 if len(sizes) == 0 or sizes.max() < 1 << 16 else 32
    ones = np.uint64(sum(1 << at for at in range(0, 64, lane)))
    out = np.zeros(len(sizes), dtype=np.uint64)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    for k in range(lane):
        np.cumsum((hashes >> np.uint64(k)) & ones, out=total[1:])
        counted = np.diff(total[bounds])
        for at in range(0, 64, lane):
            n = (counted >> np.uint64(at)) & np.uint64((1 << lane) - 1)
            out |= (2 * n > sizes).astype(np.uint64) << np.uint64(at + k)
    return out


def simhash(text: str | Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint of each text as BIGINT; a text without words has 0."""
    python_session()

    def fingerprint(column: pa.Array) -> pa.Array:
        found = [majority_bits(*shingle_hashes(part, shingle_words)) for _, part in pieces(column)]
        return pa.array(np.concatenate([np.empty(0, dtype=np.uint64), *found]).view(np.int64))

    return F.arrow_udf(fingerprint, "bigint")(text)


def table_masks() -> list[int]:
    """The positions each of the seven tables leaves out, as bit masks."""
    codes = [at % 7 + 1 for at in range(64)]
    return [sum(1 << at for at, code in enumerate(codes) if (code & table).bit_count() % 2 == 0) for table in range(1, 8)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose links connect exactly the fingerprints that a chain of
    steps of at most ``max_distance`` (0, 1 or 2) bits connects."""
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    distinct = fingerprints.select(F.col(fingerprints.columns[0]).alias("f")).distinct()
    out = [F.lit(_signed(mask)) for mask in table_masks()]
    tables = distinct.select(
        "f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.bitwise_not(mask)) for mask in out])).alias("table", "key")
    )
    met = tables.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    free = tables.join(met, ["table", "key"]).groupBy("f").agg(F.bit_or(F.element_at(F.array(*out), F.col("table") + 1)).alias("free"))
    flips = F.array(*[F.lit(_signed(1 << at)) for at in range(64)])
    near = F.filter(flips, lambda bit: F.col("free").bitwiseAND(bit) != 0)
    named = free.select("f", F.explode(F.concat(F.array(F.lit(0).cast("bigint")), near)).alias("flip"))
    hubs = named.groupBy(F.col("f").bitwiseXOR(F.col("flip")).alias("hub")).agg(
        F.collect_set("f").alias("members"), F.max(F.col("flip") == 0).alias("is_member")
    )
    # one bit apart: one of the two is the value that both name
    hubs = hubs.where(F.size("members") > 1).where(F.lit(max_distance == 2) | F.col("is_member"))
    pairs = hubs.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return pairs if max_distance else pairs.where("false")


def near_duplicates(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Fingerprint and group of every document.

    Returns doc_id, fingerprint (BIGINT) and component_id, the smallest doc_id reachable
    by steps of at most ``max_distance`` differing bits. Null texts and texts without
    words have fingerprint 0 and are linked like any other. A null doc_id counts as
    larger than all others; repeated rows come back as often as they were given.
    """
    rows = stored(documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    groups = connected_components(fingerprint_links(rows.select("fingerprint"), max_distance))
    lowest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    member = lowest.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    named = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return rows.join(member.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in at most two
    bits, with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(documents, shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
