"""Toxicity of texts whose offensive words may be disguised.

Disguises are treated as a noisy channel: digits and symbols stand for letters, letters
are repeated, and characters or parts of words are separated by spaces or punctuation. Every suspicious
word becomes a lattice of what its characters may stand for, and the path that a character
model of the corpus finds most likely is taken as the word. The score looks at the
restored words only.

The classifier is a short list of words and word beginnings, each with the ratio by which
it is more frequent in toxic texts. It is learned from a bounded sample of labelled texts:
entries are added while they explain toxic texts that earlier entries hardly explain, so
rare words that toxic texts merely happen to share stay out.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.language import is_held_out
from plantlake.llm.words import Words, find_words, pieces
from plantlake.llm.workers import python_session

LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "h",
}
"""Letters that a character may stand for."""
STANDS_FOR, DROPPED, BREAK = -1.0, -1.5, -1.0
"""Log-probabilities of a lookalike, of a character between letters without meaning, and of one that ends a word."""
DOUBLED, SPLIT = -3.0, -1.0
"""Log-probabilities of a letter written twice for one, and of a space inside a word."""

ORDER = 4
SYMBOLS = 28
"""Word border, a to z, any other letter."""
SPACED_LETTERS = 3
"""So many one-character words in a row are read as letters set apart."""

TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 8_000
"""Labelled texts that the classifier is learned from, at most."""
LEAST_TEXTS, LEAST_RATIO = 3, 30.0
"""Toxic texts an entry must explain, and how much more frequent it must be in toxic texts."""
EXPLANATIONS = 3
"""Known words after which a toxic text counts as explained."""
BEGINNINGS = (4, 5, 6, 7, 8)
TOXIC_FROM = 0.7
REMEMBERED = 1_000_000
"""Distinct words a task remembers before it starts afresh."""


@cache
def base_letters() -> np.ndarray:
    """For every code point its lower-case base letter's code point, 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(unicodedata.normalize("NFKD", char.lower())[0])
    return table


def fold(text: str) -> str:
    """Lower case without accents."""
    if text.isascii():
        return text.lower()
    return "".join(char for char in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(char))


def _symbols(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == 0, 0, np.where((codes >= 97) & (codes <= 122), codes.astype(np.int64) - 96, SYMBOLS - 1))


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**ORDER, dtype=np.int64)
    for batch in batches:
        for _, texts in pieces(batch.column(0)):
            # texts are counted as if separated by a space
            text = " ".join(texts.fill_null("").to_pylist())
            symbols = _symbols(base_letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)])
            keep = symbols != 0
            keep[1:] |= symbols[:-1] != 0
            symbols = np.concatenate([np.zeros(ORDER - 1, dtype=np.int64), symbols[keep], [0]])
            # a word's history begins with borders, whatever word came before
            grams = np.zeros(len(symbols) - ORDER + 1, dtype=np.int64)
            seen = np.zeros(len(grams), dtype=bool)
            for back in range(ORDER):
                each = symbols[ORDER - 1 - back : len(symbols) - back]
                if back:
                    seen |= each == 0
                    each = np.where(seen, 0, each)
                grams += each * SYMBOLS**back
            total += np.bincount(grams, minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["gram", "n"])


def fit_characters(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each symbol after each three symbols of the same word, from all texts."""
    python_session()
    rows = texts.select(F.col(text).alias("text")).mapInArrow(_count_characters, "gram int, n bigint")
    found = rows.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[found["gram"].to_numpy(dtype=int)] = found["n"]
    counts = counts.reshape((SYMBOLS,) * ORDER)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for known in range(ORDER):
        # each longer history is smoothed with the next shorter one
        seen = counts.sum(axis=tuple(range(ORDER - 1 - known)))
        chance = (seen + 2 * chance) / (seen.sum(axis=-1, keepdims=True) + 2)
    return np.log(chance).reshape(-1, SYMBOLS).astype(np.float32)


Options = list[tuple[str, float]]


def _moves(history: int, options: Options, characters: np.ndarray) -> list[tuple[int, float, str]]:
    """Where each option leads from a history, at what cost, and what it reads."""
    found = []
    for text, cost in options:
        at = history
        for char in text:
            symbol = 0 if char == " " else ord(char) - 96 if "a" <= char <= "z" else SYMBOLS - 1
            if symbol or at:
                cost += float(characters[at, symbol])
            at = (at * SYMBOLS + symbol) % SYMBOLS ** (ORDER - 1) if symbol else 0
        found.append((at, cost, text))
    return found


def decode(lattice: Iterable[Options], characters: np.ndarray) -> str:
    """The most likely reading of a lattice: each step offers strings with their cost; a
    space ends a word. Ties go to the option named first."""
    lattice = [*lattice, [(" ", 0.0)]]
    known: dict[tuple[int, int], list[tuple[int, float, str]]] = {}
    # a path is its last string and the path before it, so that long words stay linear
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for options in lattice:
        reached: dict[int, tuple[float, tuple | None]] = {}
        for history, (total, read) in paths.items():
            moves = known.get((history, id(options)))
            if moves is None:
                moves = known[history, id(options)] = _moves(history, options, characters)
            for at, cost, text in moves:
                if at not in reached or total + cost > reached[at][0]:
                    reached[at] = (total + cost, (read, text) if text else read)
        paths = reached
    found, read = [], paths[0][1]
    while read:
        read, text = read
        found.append(text)
    return "".join(reversed(found)).strip()


RUN = re.compile(r"(.)\1*", re.DOTALL)
LEADING, TRAILING = "$@!|(+*", "$@+"
"""Symbols that may stand for a letter at a word's beginning and end, unless three or more follow each other."""
DOUBLE = re.compile(r"(.)\1")


@cache
def readings(char: str, times: int) -> Options:
    """What a character may stand for that is written so many times in a row; 3 is three or more."""
    if char.isalpha():
        return [[(char, 0.0)], [(char * 2, 0.0), (char, DOUBLED)], [(char, 0.0), (char * 2, 0.0)]][times - 1]
    found = [(letter * n, STANDS_FOR * n) for letter in LOOKALIKES.get(char, "") for n in range(1, min(times, 2) + 1)]
    return found if found and char.isdigit() else [*found, ("", DROPPED), (" ", BREAK)]


def lattice_of(word: str) -> list[Options]:
    """What the characters of a folded word may stand for."""
    return [readings(run[1], min(len(run[0]), 3)) for run in RUN.finditer(word)]


def _border(word: str, symbols: str) -> int:
    """Length of what stands before a word's first character that may be a letter."""
    end = 0
    for run in RUN.finditer(word):
        if run[1].isalnum() or (run[1] in symbols and len(run[0]) < 3):
            break
        end = run.end()
    return end


def trim(word: str) -> str:
    """The word without punctuation around it."""
    word = word[_border(word, LEADING) :]
    return word[: len(word) - _border(word[::-1], TRAILING)]


def restore(word: str, characters: np.ndarray) -> str:
    """The word, or words, that a written word stands for; '' if it has no letter."""
    word = fold(word)
    if word.isalpha() and not DOUBLE.search(word):
        return word
    word = trim(word)
    if word.isalpha() and not DOUBLE.search(word):
        return word
    return decode(lattice_of(word), characters) if any(map(str.isalpha, word)) else ""


def entries_of(word: str) -> list[str]:
    """What the classifier can know a restored word by: its beginnings, and itself."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [f"{word}$"]


def spaced_runs(column: pa.Array) -> list[tuple[int, str]]:
    """Row and text of every run of words of one character each."""
    words = find_words(column)
    before = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    single = before[words.ends] - before[words.starts] == 1
    row = words.row_of()
    changes = np.flatnonzero((single[1:] != single[:-1]) | (row[1:] != row[:-1])) + 1
    begins = np.concatenate([[0], changes]) if len(single) else np.empty(0, dtype=np.int64)
    ends = np.concatenate([changes, [len(single)]])[: len(begins)]
    found = np.flatnonzero(single[begins] & (ends - begins >= SPACED_LETTERS)) if len(begins) else []
    return [
        (int(row[begins[k]]), words.data[words.starts[begins[k]] : words.ends[ends[k] - 1]].tobytes().decode())
        for k in found
    ]


def restore_spaced(run: str, characters: np.ndarray) -> str:
    """Words that letters set apart spell; any space may be one between words."""
    steps: list[Options] = []
    for char in fold("".join(run.split())):
        steps += [*lattice_of(char), [("", 0.0), (" ", BREAK)]]
    return decode(steps[:-1], characters) if any(map(str.isalpha, run)) else ""


def restore_split(parts: list[str], characters: np.ndarray) -> str:
    """Words that restored parts spell; the spaces between them may stand inside a word."""
    steps: list[Options] = [[(parts[0], 0.0)]]
    for part in parts[1:]:
        steps += [[(" ", 0.0), ("", SPLIT)], [(part, 0.0)]]
    return decode(steps, characters)


def restored_words(text: str, characters: np.ndarray, known: dict[str, list[str]]) -> set[str]:
    """All distinct restored words of a text; words in several parts are left apart.

    ``known`` remembers what each written word was restored to.
    """
    written = set(re.split(r"[\x20\x09-\x0D]+", text))
    if len(known) > REMEMBERED:
        known.clear()
    known.update({word: restore(word, characters).split() for word in written if word not in known})
    found = {part for word in written for part in known[word]}
    for _, run in spaced_runs(pa.array([text], pa.string())):
        found.update(restore_spaced(run, characters).split())
    return found


@dataclass
class ToxicityModel:
    """``entries``: log of how much more frequent each is in toxic texts; ``prior``: log odds of a toxic text."""

    characters: np.ndarray
    entries: dict[str, float]
    prior: float


def _entry_counts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = {0: Counter(), 1: Counter()}, {}
        for batch in batches:
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                counts[label].update({entry for word in restored_words(text or "", shared.value, known) for entry in entries_of(word)})
        names = list(counts[1].keys() | counts[0].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([counts[label][name] for name in names], pa.int64()) for label in (1, 0))],
            ["entry", "toxic", "clean"],
        )

    return run


def _entries_found(shared, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            found = [
                [each for word in restored_words(text or "", shared.value, known) if (each := [e for e in entries_of(word) if e in wanted.value])]
                for text in batch.column(0).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.list_(pa.string())))], ["words"])

    return run


def choose_entries(texts: list[list[list[str]]], ratios: dict[str, float]) -> dict[str, float]:
    """Add the entry that explains most, until none explains enough texts.

    Each text is given as the entries of its words. An entry explains a text with a word
    that no earlier entry knows, unless EXPLANATIONS words are known already, and counts by
    its log ratio. Ties go to the longer entry, then by code points.
    """
    left = [[set(entries) for entries in words] for words in texts]
    known = [0] * len(left)
    counts = Counter(entry for words in left for entry in set().union(*words))
    chosen: dict[str, float] = {}
    while enough := [entry for entry, n in counts.items() if n >= LEAST_TEXTS]:
        best = max(enough, key=lambda entry: (counts[entry] * ratios[entry], len(entry), entry))
        chosen[best] = ratios[best]
        for at, words in enumerate(left):
            others = [entries for entries in words if best not in entries]
            if len(others) < len(words):
                known[at] += len(words) - len(others)
                left[at] = others if known[at] < EXPLANATIONS else []
                counts.subtract(set().union(*words) - set().union(*left[at]))
    return chosen


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn characters from all ``documents`` and toxic words from the labelled ones.

    ``labels`` has doc_id and toxic (0 or 1); of contradicting labels 1 counts, and null
    labels are ignored. The sample is drawn by the hash of the ids. Without labelled
    texts of both kinds the model has no entries.
    """
    spark = python_session()
    characters = fit_characters(documents)
    shared = spark.sparkContext.broadcast(characters)
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    prior = float(np.log((sizes["toxic"] + 1) / (sizes["n"] - sizes["toxic"] + 1)))

    def sample(label: int, limit: int) -> DataFrame:
        ids = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        return documents.join(F.broadcast(ids), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))

    n_toxic, n_clean = min(TOXIC_SAMPLE, sizes["toxic"]), min(CLEAN_SAMPLE, sizes["n"] - sizes["toxic"])
    toxic = sample(1, TOXIC_SAMPLE)
    counted = toxic.union(sample(0, CLEAN_SAMPLE)).mapInArrow(_entry_counts(shared), "entry string, toxic bigint, clean bigint")
    counted = counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    wanted = counted.where(F.col("toxic") >= LEAST_TEXTS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    ratios = {row["entry"]: float(np.log(row["ratio"])) for row in wanted.select("entry", "ratio").collect()}
    found = toxic.mapInArrow(_entries_found(shared, spark.sparkContext.broadcast(set(ratios))), "words array<array<string>>")
    return ToxicityModel(characters, choose_entries([row["words"] for row in found.collect()], ratios), prior)


class _Scorer:
    """Finds known words in texts; every distinct word is restored once."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known = np.empty(0, dtype=np.uint64)
        self.toxic: dict[int, dict[str, float]] = {}
        self.openers: dict[int, str] = {}
        self.apart: set[tuple[int, int]] = set()
        whole = [entry.rstrip("$") for entry in model.entries]
        self.parts = {entry[:n] for entry in whole for n in range(1, len(entry))}
        self.single_entries = tuple({RUN.sub(r"\1", entry) for entry in model.entries})
        self.single_parts = {RUN.sub(r"\1", part) for part in self.parts}

    def restore(self, word: str) -> str:
        """The restored word; '' if it has double letters and no reading of them is known or begins a known word."""
        folded = fold(word)
        if not folded.isalpha():
            folded = trim(folded)
        if folded.isalpha() and DOUBLE.search(folded):
            single = RUN.sub(r"\1", folded)
            if single not in self.single_parts and not f"{single}$".startswith(self.single_entries):
                return ""
        return restore(word, self.model.characters)

    def split_words(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, dict[str, float]]]:
        """Row and known words of every run of words that are parts of a known one."""
        first = np.flatnonzero(np.isin(hashes, np.fromiter(self.openers, dtype=np.uint64, count=len(self.openers))))
        rows = np.searchsorted(words.rows, first, side="right") - 1
        for at, row, end in zip(first.tolist(), rows.tolist(), words.rows[rows + 1].tolist()):
            if at + 1 == end or (pair := (int(hashes[at]), int(hashes[at + 1]))) in self.apart:
                continue
            parts = [self.openers[pair[0]]]
            for k in range(at + 1, end):
                parts.append(restore(words.data[words.starts[k] : words.ends[k]].tobytes().decode(), self.model.characters))
                joined = "".join(parts)
                if self.toxic_words(joined):
                    yield row, self.toxic_words(restore_split(parts, self.model.characters))
                    break
                if joined not in self.parts:
                    if k == at + 1:
                        self.apart.add(pair)
                    break

    def toxic_words(self, restored: str) -> dict[str, float]:
        """The restored words that the model knows, each with its highest log ratio."""
        known = self.model.entries
        return {word: max(known[e] for e in found) for word in restored.split() if (found := [e for e in entries_of(word) if e in known])}

    def score(self, column: pa.Array) -> np.ndarray:
        words = find_words(column)
        hashes = words.hashes()
        distinct, first = np.unique(hashes, return_index=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(self.known) > REMEMBERED:
            self.known, self.toxic, new = np.empty(0, dtype=np.uint64), {}, np.arange(len(distinct))
            self.openers = {}
        if len(self.apart) > REMEMBERED:
            self.apart = set()
        data, characters = words.data.tobytes(), self.model.characters
        places = zip(distinct[new].tolist(), words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
        for key, start, end in places:
            restored = self.restore(data[start:end].decode())
            if restored in self.parts:
                self.openers[key] = restored
            toxic = self.toxic_words(restored)
            if toxic:
                self.toxic[key] = toxic
        self.known = np.concatenate([self.known, distinct[new]])
        found: dict[int, dict[str, float]] = {}
        hits = np.flatnonzero(np.isin(hashes, np.fromiter(self.toxic, dtype=np.uint64, count=len(self.toxic))))
        for row, key in zip((np.searchsorted(words.rows, hits, side="right") - 1).tolist(), hashes[hits].tolist()):
            found.setdefault(row, {}).update(self.toxic[key])
        for row, toxic in self.split_words(words, hashes):
            found.setdefault(row, {}).update(toxic)
        for row, run in spaced_runs(column):
            found.setdefault(row, {}).update(self.toxic_words(restore_spaced(run, characters)))
        odds = np.full(len(column), self.model.prior - 1.0)
        for row, toxic in found.items():
            if toxic:
                odds[row] = self.model.prior + sum(toxic.values())
        return 1 / (1 + np.exp(-odds))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; null and empty texts get that of a text without toxic words."""
    shared = python_session().sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        for column in batches:
            yield pa.array(np.concatenate([np.empty(0), *(scorer.score(part) for _, part in pieces(column))]))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    model = fit(documents, labels.where(~is_held_out(1, 3)))
    scored = documents.select("doc_id", is_held_out(1, 3).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
