"""Spelling variants: words one edit apart, and the frequent form that rare ones stand for.

Words become vectors of letter counts. One inserted or deleted letter changes one count by
one, a replaced letter changes two, so words one edit apart lie at a squared distance of at
most two. The matrix product of a block of such vectors gives all squared distances in it;
what is near is then compared letter by letter.

A block holds words of one length and the next longer ones that agree in half of their
letters: the alphabet is dealt into four sets, and one edit touches at most two of them, so
two words one edit apart agree in the counts of at least one pair of sets.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.blocks import paired_blocks, whole_blocks
from plantlake.llm.words import mix
from plantlake.llm.workers import python_session
from plantlake.session import stored

SHORTEST = 7
"""Code points of the shortest words that are compared."""
RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")
TYPO_EVERY = 31
"""One in so many words of a text loses a letter."""
FLUSH = 200_000
"""Distinct words a task counts before it hands them on."""


def words_of(doc_id: int | None, text: str) -> Counter[str]:
    """Words of a text with their number.

    A word is a run of Latin letters with A to Z in lower case. The checksum of the id and
    the word decides whether it loses a letter, and which.
    """
    found: Counter[str] = Counter()
    # only ASCII letters change when bytes are lower-cased
    for word, n in Counter(RUN.findall(text.encode().lower().decode())).items():
        mark = zlib.crc32(f"{doc_id}:{word}".encode())
        if mark % TYPO_EVERY == 0:
            at = mark % len(word)
            word = word[:at] + word[at + 1 :]
        if len(word) >= SHORTEST:
            found[word] += n
    return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts.update(words_of(doc_id, text))
            if len(counts) > FLUSH:
                yield handed_on()
                counts.clear()
    yield handed_on()


LETTERS = "eariotnslcudpmhgbfywkvxzjq" + "".join(map(chr, range(0xC0, 0x100)))
"""All letters of words; those of a to z by how common they are."""
SETS = 4
SET_OF = np.array([k if (at // SETS) % 2 == 0 else SETS - 1 - k for at in range(len(LETTERS)) for k in [at % SETS]])
"""The set of each letter, dealt so that every set has common and rare ones."""
AGREEING = list(combinations(range(SETS), 2))
"""Pairs of sets whose letters two words may agree in."""
BLOCK_WORDS = 2048
CELLS = 1 << 22
"""Letters compared at once."""


class Spelled:
    """The letters of many words, and how often each word has each letter."""

    def __init__(self, words: list[str]):
        place = np.zeros(256, dtype=np.int64)
        place[np.frombuffer(LETTERS.encode("latin-1"), dtype=np.uint8)] = np.arange(len(LETTERS))
        self.letters = place[np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)]
        self.lengths = np.array([len(word) for word in words], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        cells = np.repeat(np.arange(len(words)), self.lengths) * len(LETTERS) + self.letters
        # whole numbers up to the longest word's square must stay exact
        exact = np.float32 if not len(words) or self.lengths.max() < 4096 else np.float64
        self.counts = np.bincount(cells, minlength=len(words) * len(LETTERS)).reshape(-1, len(LETTERS)).astype(exact)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each word of ``b`` is that of ``a`` with one letter replaced or inserted;
        it has the same length, or one letter more."""
        found = np.zeros(len(a), dtype=bool)
        order = np.argsort(self.lengths[a], kind="stable")
        at = 0
        while at < len(order):
            step = max(1, CELLS // int(self.lengths[a[order[min(at + CELLS // 64, len(order) - 1)]]]))
            pairs = order[at : at + step]
            size = self.lengths[a[pairs], None]
            k = np.arange(int(size.max()))
            inside = k < size
            last = len(self.letters) - 1
            ours = self.letters[np.minimum(self.starts[a[pairs], None] + k, last)]
            theirs = self.starts[b[pairs], None] + k
            differ = (ours != self.letters[np.minimum(theirs, last)]) & inside
            later = (ours != self.letters[np.minimum(theirs + 1, last)]) & inside
            behind = np.logical_or.accumulate(differ, axis=1)
            same_length = self.lengths[b[pairs]] == size[:, 0]
            found[pairs] = np.where(same_length, differ.sum(axis=1) == 1, ~(later & behind).any(axis=1))
            at += step
        return found


def _blocks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word once for each pair of sets and each of the two lengths it is compared at."""
    random = np.random.default_rng(5)
    weights = random.integers(1, 1 << 62, len(LETTERS), dtype=np.uint64)
    length_weight = np.uint64(random.integers(1, 1 << 62) | 1)
    for batch in batches:
        spelled = Spelled(batch.column(0).to_pylist())
        counts = spelled.counts.astype(np.uint64)
        sums = [counts[:, SET_OF == k] @ weights[SET_OF == k] for k in range(SETS)]
        for which, (one, two) in enumerate(AGREEING):
            for longer in (False, True):
                length = (spelled.lengths - longer).astype(np.uint64)
                key = mix(sums[one] + mix(sums[two] + mix(length * length_weight)))
                # the lowest bits tell which sets agree
                key = (key & ~np.uint64(7)) | np.uint64(which)
                columns = [pa.array(key.view(np.int64)), batch.column(0), batch.column(1), pa.array(np.full(len(batch), longer))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n", "longer"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of words one edit apart, each pair from one block only."""
    for table, bounds in whole_blocks(batches):
        words = table.column("word").combine_chunks()
        spelled = Spelled(words.to_pylist())
        counts, squares = spelled.counts, (spelled.counts**2).sum(axis=1)
        longer, part = table.column("longer").to_numpy(), table.column("part").to_numpy()
        split = table.column("first").to_numpy() != table.column("second").to_numpy()
        pairs = [np.empty((2, 0), dtype=np.int64)]
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            rows = np.arange(begin, end)
            short, long = rows[~longer[begin:end]], rows[longer[begin:end]]
            for others, distance in ((short, 2), (long, 1)):
                if len(short) and len(others):
                    apart = squares[short, None] + squares[others] - 2 * (counts[short] @ counts[others].T)
                    a, b = np.nonzero(apart == distance)
                    pairs.append(np.stack([short[a], others[b]]))
        a, b = np.concatenate(pairs, axis=1)
        keep = np.where(longer[b], True, a < b) & (~split[a] | (part[a] != part[b]))
        a, b = a[keep], b[keep]
        changed = counts[a] != counts[b]
        touched = np.stack([changed[:, SET_OF == k].any(axis=1) for k in range(SETS)], axis=1)
        first = np.argmin(np.stack([touched[:, one] | touched[:, two] for one, two in AGREEING], axis=1), axis=1)
        own = first == (table.column("key").to_numpy()[a] & 7)
        a, b = a[own], b[own]
        near = spelled.one_edit_apart(a, b)
        a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(a)), words.take(pa.array(b)), table.column("n").combine_chunks().take(pa.array(b))], ["word", "near", "near_n"]
        )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` leads to."""
    now = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        # every step doubles the distance; forms grow tenfold in number, so chains are short
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        met = stored(now.join(further, "root", "left"), "forms")
        now = met.select("word", F.coalesce("further", "root").alias("root"))
        if met.where("further is not null").isEmpty():
            return now


def spelling_variants(documents: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word that occurs at least ``least`` times, with the form it is a variant of.

    Returns word, form, root, n, n_near and form_n. Near words differ by exactly one
    inserted, deleted or replaced letter. ``form`` is the near word with the largest n, of
    equal ones the first by code points, if that is at least ``ratio`` times the word's own;
    ``root`` follows forms to the last one. Words without a form have null in ``form`` and
    ``form_n`` and are their own root. Null and empty texts have no words, a null id counts
    as the text 'None', and repeated rows count as often as they are given.
    """
    python_session()
    counted = documents.where("text is not null").select("doc_id", "text").mapInArrow(_count_words, "word string, n bigint")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "words")
    rows = words.mapInArrow(_blocks_of_words, "key bigint, word string, n bigint, longer boolean")
    pairs = paired_blocks(rows, "word", BLOCK_WORDS).mapInArrow(_near_words, "word string, near string, near_n bigint")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.col1")
    is_form = form_n >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, form_n).alias("form_n"),
    )
    found = stored(found, "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
