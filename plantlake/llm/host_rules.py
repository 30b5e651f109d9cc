"""Quality rules judged by host.

Documents are measured and tested by simple rules. A single failure says little about a
host and few documents say little about its rate, so every host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves. A host
whose shrunk rate is above the limit is rejected with all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.words import GAP, find_words, mix, pieces, span_hashes, sums, window_hashes
from plantlake.llm.workers import python_session
from plantlake.session import stored

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOLS_PER_WORD = 0.5
MOST_DUPLICATE_LINES_PER_WORD = 0.05
MOST_HOST_FAILURES = 0.5
"""A host is rejected when more than this share of its documents is expected to fail a rule."""

RULES = {
    "few_words": f"n_words < {LEAST_WORDS}",
    "repetition": f"100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words",
    "symbols": f"n_symbols > {MOST_SYMBOLS_PER_WORD} * n_words",
    "duplicate_lines": f"n_dup_lines > {MOST_DUPLICATE_LINES_PER_WORD} * n_words",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - (data[ends - 1] == 0x0A) if len(starts) else ends
    filled = sums(~GAP[data], np.concatenate([starts, [len(data)]])) > 0
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(offsets, starts, side="right") - 1
    key = span_hashes(data, starts, ends) ^ mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    n = len(offsets) - 1
    return np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)


def _repeated_words(hashes: np.ndarray, row: np.ndarray, rows: np.ndarray) -> np.ndarray:
    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(row[: len(windows)] == row[REPEAT_WINDOW - 1 :]) if len(windows) else np.empty(0, dtype=np.int64)
    keys = windows[inside] ^ mix(row[inside].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = inside[np.isin(keys, twice)] if len(twice) else inside[:0]
    edges = np.zeros(len(hashes) + 1, dtype=np.int32)
    edges[found] += 1
    edges[found + REPEAT_WINDOW] -= 1
    return sums(np.cumsum(edges[:-1]) > 0, rows)


def measure(text: str | Column) -> Column:
    """A struct of the text's measures; a null text has zeros.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    five-word windows that occur more than once.
    """
    python_session()

    def run(column: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] for _ in MEASURES]
        for _, part in pieces(column):
            words = find_words(part)
            data, offsets = words.data, words.offsets
            values = (
                words.counts,
                sums(((data & 0xC0) != 0x80) & ~GAP[data], offsets),
                sums(SYMBOLS[data], offsets),
                _duplicate_lines(data, offsets),
                _repeated_words(words.hashes(), words.row_of(), words.rows),
            )
            for total, value in zip(found, values):
                total.append(value.astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(each)) for each in found], names=list(MEASURES))

    return F.arrow_udf(run, f"struct<{','.join(f'{name}:bigint' for name in MEASURES)}>")(text)


def fit_beta_prior(hosts: DataFrame, failures: list[str]) -> dict[str, tuple[float, float]]:
    """For each column of failure counts the (a, b) of a beta distribution of host rates.

    ``hosts`` has n, the documents of each host. The moments of the rates give the prior:
    the spread beyond what chance explains sets its weight, at least one document's. Hosts
    that differ no more than by chance share one rate.
    """
    columns = []
    for name in failures:
        rate = F.sum(name) / F.sum("n")
        columns += [rate.alias(f"{name}_mean"), (F.sum(F.col(name) * F.col(name) / F.col("n")) / F.sum("n")).alias(f"{name}_square")]
    row = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), *columns).first()
    prior = {}
    for name in failures:
        mean = row[f"{name}_mean"] or 0.0
        by_chance = mean * (1 - mean) * row["hosts"] / (row["n"] or 1)
        spread = (row[f"{name}_square"] or 0.0) - mean * mean - by_chance
        weight = max(1.0, mean * (1 - mean) / spread - 1) if spread > 1e-12 else 1e6
        prior[name] = (mean * weight, (1 - mean) * weight)
    return prior


def judge_by_host(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, the measures, base_failed (few words or much repetition), host_rate
    (the host's highest shrunk failure rate of any rule) and kept: neither failed itself
    nor from a rejected host. Documents without a host count as one host; repeated rows
    come back as often as they were given.
    """
    rows = documents.select("doc_id", F.col(host).alias("host"), measure("text").alias("m")).select("doc_id", "host", "m.*")
    rows = rows.withColumn("host", F.coalesce(F.concat(F.lit("h"), F.col("host").cast("string")), F.lit("")))
    rows = stored(rows, "measures")
    failed = [F.sum(F.expr(rule).cast("int")).alias(name) for name, rule in RULES.items()]
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), *failed)
    prior = fit_beta_prior(hosts, list(RULES))
    shrunk = [(F.col(name) + a) / (F.col("n") + a + b) for name, (a, b) in prior.items()]
    verdicts = stored(hosts.select("host", F.greatest(*shrunk).alias("host_rate")), "hosts")
    base_failed = F.expr(f"({RULES['few_words']}) or ({RULES['repetition']})")
    return rows.join(verdicts, "host").select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("host_rate") <= MOST_HOST_FAILURES)).alias("kept"),
        "host_rate",
    )
