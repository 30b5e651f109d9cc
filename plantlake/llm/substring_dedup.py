"""Removal of long passages that an earlier document already has.

A passage is a window of consecutive words. Hashing every window of every document would
multiply the corpus, so short anchors are hashed only at the positions of a difference
cover: modulo the period, every offset between two documents is a difference of two cover
positions. Two equal windows therefore always hold an equal anchor at the same place, and
only windows around an anchor that two different texts share are hashed in full and
compared.

Which anchors are shared is kept as a bit table of fixed size. Two anchors may share a
bit; that only makes more windows be compared, never a wrong removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.words import Words, find_words, pieces, window_hashes
from plantlake.llm.workers import python_session
from plantlake.session import stored

PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
"""Every number modulo PERIOD is a difference of two of these."""

BITS = 28
"""The table of shared anchors has 2**BITS bits (32 MiB)."""

LAST = (1 << 63) - 1


def cover_anchors(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of ``width`` words at cover positions inside one row: first word, hash."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    row = words.row_of()
    in_row = np.arange(len(hashes)) - words.rows[row]
    covered = np.zeros(PERIOD, dtype=bool)
    covered[COVER] = True
    at = np.flatnonzero(covered[in_row[:n] % PERIOD] & (row[:n] == row[width - 1 :]))
    return at, window_hashes(hashes, width)[at]


def word_sequences(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row's whole word sequence, 0 for a row without words."""
    bounds = zip(words.rows[:-1].tolist(), words.rows[1:].tolist())
    return np.array([int(window_hashes(hashes[a:b], b - a)[0]) if b > a else 0 for a, b in bounds], dtype=np.uint64).view(np.int64)


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                words = find_words(texts)
                hashes = words.hashes()
                at, anchors = cover_anchors(words, hashes, window - PERIOD + 1)
                content = (word_sequences(words, hashes) >> 32).astype(np.int32)[words.row_of()[at]]
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(content)], ["anchor", "content"])

    return run


def shared_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Bit table of the anchors that occur in texts of different content."""
    rows = texts.mapInArrow(_anchor_rows(window), "anchor bigint, content int")
    shared = rows.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    slot = F.shiftrightunsigned("anchor", 64 - BITS)
    bits = shared.groupBy(F.shiftright(slot, 6).cast("int").alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITS}) & 63 as int))")).alias("bits")
    )
    table = np.zeros(1 << (BITS - 6), dtype=np.int64)
    found = bits.toArrow()
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _candidate_windows(window: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for first, texts in pieces(batch.column(0)):
                words = find_words(texts)
                hashes = words.hashes()
                at, anchors = cover_anchors(words, hashes, window - PERIOD + 1)
                slot = anchors >> np.uint64(64 - BITS)
                known = at[(table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
                # a window holds the anchors that begin at most PERIOD - 1 words after it
                edges = np.zeros(len(hashes) + 1, dtype=np.int32)
                np.add.at(edges, np.maximum(known - PERIOD + 1, 0), 1)
                np.add.at(edges, known + 1, -1)
                row = words.row_of()
                starts = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                starts = starts[starts + window <= len(hashes)]
                starts = starts[row[starts] == row[starts + window - 1]]
                bounds = np.searchsorted(starts, words.rows).astype(np.int32)
                found = window_hashes(hashes, window)[starts].view(np.int64)
                in_row = (starts - words.rows[row[starts]]).astype(np.int32)
                content = word_sequences(words, hashes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(first, len(texts)),
                        batch.column(2).slice(first, len(texts)),
                        pa.array(content),
                        pa.array(words.counts >= window),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(in_row)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(found)),
                    ],
                    ["id", "version", "content", "long", "starts", "windows"],
                )

    return run


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Where documents repeat a window of a document with a smaller id.

    ``texts`` has text, id and version (telling apart texts with equal ids). Returns a row
    for each id and version that repeats something: ``starts``, the first words of its
    repeated windows, and ``whole``, true if an earlier document has the same words.
    """
    spark = python_session()
    shared = spark.sparkContext.broadcast(shared_anchors(texts.select("text"), window))
    schema = "id bigint, version bigint, content bigint, long boolean, starts array<int>, windows array<bigint>"
    candidates = stored(texts.select("text", "id", "version").mapInArrow(_candidate_windows(window, shared), schema), "windows")

    single = candidates.select("id", "version", F.explode(F.arrays_zip("starts", "windows")).alias("at")).select(
        "id", "version", F.col("at.starts").alias("start"), F.col("at.windows").alias("window")
    )
    # written first, so that Spark can split the rows of a passage that very many documents share
    first = single.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    first = stored(first.select("window", "first"), "first-windows")
    repeated = single.join(first, "window").where("id > first").groupBy("id", "version").agg(F.collect_list("start").alias("starts"))

    copies = candidates.where("long").select("id", "version", "content")
    origin = copies.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    origin = stored(origin.select("content", "first"), "first-copies")
    copied = copies.join(origin, "content").where("id > first").select("id", "version").distinct()
    return (
        repeated.withColumn("whole", F.lit(False))
        .union(copied.select("id", "version", F.array().cast("array<int>"), F.lit(True)))
        .groupBy("id", "version")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"), F.max("whole").alias("whole"))
    )


def _cut(window: int):
    def run(texts: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, at, copied in zip(texts, starts, whole):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if copied.as_py():
                words = []
            elif at.is_valid and len(at):
                edges = np.zeros(total[-1] + 1, dtype=np.int32)
                begin = np.unique(at.values.to_numpy())
                edges[begin] += 1
                edges[begin + window] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    return run


def remove_repeated_passages(documents: DataFrame, window: int = 50, result: str = "kept") -> DataFrame:
    """The documents with a struct column ``result``: text (words kept, joined by one
    space), n_words and n_removed.

    A word goes if it lies in a window of ``window`` words whose words also stand, in the
    same order, in a document with a smaller doc_id. All windows are judged on the texts
    as given. Null texts have no words; a null doc_id counts as larger than all others;
    documents with equal doc_id do not remove each other's passages.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    key = {"id": F.coalesce("doc_id", F.lit(LAST)), "version": F.xxhash64("text")}
    found = repeated_windows(documents.select("text", *[column.alias(name) for name, column in key.items()]), window)
    id_column, version_column = "__passage_id", "__passage_version"
    found = found.withColumnsRenamed({"id": id_column, "version": version_column, "starts": "__starts", "whole": "__whole"})
    rows = documents.withColumns({id_column: key["id"], version_column: key["version"]})
    joined = rows.join(found, [id_column, version_column], "left")
    # only texts that repeat something are sent to Python; the others keep all their words
    repeats = F.col("__whole").isNotNull()
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    # called nondeterministic so that Spark runs it once, however often the result is used
    cut = F.arrow_udf(_cut(window), "struct<text:string,n_words:bigint,n_removed:bigint>").asNondeterministic()
    joined = joined.withColumn("__words", F.when(~repeats, words)).withColumn(
        "__cut", cut(F.when(repeats, F.col("text")), F.col("__starts"), F.coalesce("__whole", F.lit(False)))
    )
    spaces = F.length("__words") - F.length(F.translate("__words", " ", ""))
    n_words = F.when(F.col("__words") == "", 0).otherwise(spaces + 1).cast("bigint")
    kept = F.struct(
        F.coalesce("__words", "__cut.text").alias("text"),
        F.coalesce(n_words, "__cut.n_words").alias("n_words"),
        F.when(repeats, F.col("__cut.n_removed")).otherwise(0).alias("n_removed"),
    )
    return joined.select(*documents.columns, kept.alias(result))


def deduplicate_passages(documents: DataFrame) -> DataFrame:
    """Words and removed words of every document, and the SHA-256 of what is kept, when
    passages of 50 words that an earlier document has are removed."""
    kept = remove_repeated_passages(documents.select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text"), 256).alias("kept_sha256"))
