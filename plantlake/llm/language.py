"""Language identification: multinomial naive Bayes over hashed character n-grams.

Learning counts the hashed n-grams of every labelled text in one distributed pass and
gathers a matrix of (languages x buckets) counts, whose size does not depend on the
number of texts. Scoring looks the n-grams of many texts up at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.words import pieces, sums, utf8
from plantlake.llm.workers import python_session

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
RESULT = "struct<language:string,score:double>"


@cache
def letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for every other character."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the rows' bounds in them (one n-gram of each order starts
    at every character kept), and the number of letters per row.

    Everything that is no letter counts as one gap between words, also at both ends.
    """
    data, offsets = utf8(column)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)]
    n_letters = sums(codes != 0, begins)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    starts = begins[:-1][np.diff(begins) > 0]
    keep[starts] = True
    codes = codes[keep].astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum(keep)])[begins]
    row_starts = np.zeros(len(codes) + max(ORDERS), dtype=bool)
    row_starts[bounds[:-1]] = True
    padded = np.concatenate([codes, np.zeros(max(ORDERS), dtype=np.uint64)])
    key = np.zeros(len(codes), dtype=np.uint64)
    inside = np.ones(len(codes), dtype=bool)
    out = np.empty((len(codes), len(ORDERS)), dtype=np.int32)
    for k in range(max(ORDERS)):
        if k:
            inside &= ~row_starts[k : k + len(codes)]
        # beyond the end of its text an n-gram sees a gap
        key = key * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[k : k + len(codes)], 0) + np.uint64(k + 1)
        if k + 1 in ORDERS:
            out[:, ORDERS.index(k + 1)] = (key * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 15)
    return out, bounds, n_letters


@dataclass
class LanguageModel:
    """Log-probabilities by bucket and language, and the log of each language's share of texts."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task: language, bucket (-1: texts), number."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for at, texts in pieces(batch.column(0)):
            names = batch.column(1).slice(at, len(texts))
            for name in names.unique().to_pylist():
                own = texts.filter(pa.compute.equal(names, name))
                found, _, _ = ngrams(own)
                if name not in totals:
                    totals[name] = np.zeros(BUCKETS + 1, dtype=np.int64)
                totals[name][1:] += np.bincount(found.ravel(), minlength=BUCKETS)
                totals[name][0] += len(own)
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used - 1, pa.int32()), pa.array(counts[used])],
            names=["language", "bucket", "n"],
        )


def fit(texts: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row whose text and language are not null.

    With no such row the model knows no language and predicts ``und`` everywhere.
    """
    python_session()
    rows = texts.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = (
        rows.mapInArrow(_count, "language string, bucket int, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(counts["language"].unique())
    table = np.zeros((BUCKETS + 1, len(names)))
    table[counts["bucket"].to_numpy(dtype=int) + 1, np.searchsorted(names, counts["language"])] = counts["n"]
    smoothed = table[1:] + 0.5
    priors = np.log(table[0] / table[0].sum()) if names else np.empty(0)
    return LanguageModel(names, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), priors)


def identify(text: str | Column, model: LanguageModel) -> Column:
    """``language`` and ``score`` (its posterior probability) of each text, as one struct.

    A null text and a text without any letter get ``und`` with score 0. Equal posteriors
    go to the first language in code-point order.
    """
    shared = python_session().sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        known = shared.value
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        best, sure = [np.empty(0, dtype=np.int64)], [np.empty(0)]
        for _, part in pieces(column):
            found, bounds, n_letters = ngrams(part)
            total = np.tile(known.log_priors, (len(part), 1))
            for at, language in enumerate(known.languages):
                each = known.log_probs[:, at][found].sum(axis=1, dtype=np.float64)
                total[:, at] += np.diff(np.concatenate([[0.0], np.cumsum(each)])[bounds])
            if not known.languages:
                best.append(np.zeros(len(part), dtype=np.int64))
                sure.append(np.zeros(len(part)))
                continue
            top = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            best.append(np.where(n_letters > 0, top, len(known.languages)))
            sure.append(np.where(n_letters > 0, share, 0.0))
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(sure), pa.float64())],
            names=["language", "score"],
        )

    return F.arrow_udf(score, RESULT)(text)


def is_held_out(remainder: int, divisor: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept out of learning: by CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor == remainder


def predict_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out quarter.

    Returns doc_id, held_out, lang_pred and score for every row, repeated rows included.
    """
    rows = documents.select("doc_id", "text", "lang", is_held_out(2, 4).alias("held_out"))
    model = fit(rows.where(~F.col("held_out")))
    found = rows.select("doc_id", "held_out", identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score"))
