"""Packing of tokenized documents into sequences by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two, longest first. Each
piece is a sequence of its own, so no sequence crosses documents and none needs padding.
Pieces of equal length are dealt into batches of about the same number of tokens. Every task
fills batches of its own, so the many longest pieces need not meet in one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantlake.llm.words import find_words, pieces
from plantlake.llm.workers import python_session

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
BATCH_TOKENS = 1 << 16
"""Tokens of a full batch."""
MARK = "\x1f"
"""Stands between words given to the tokenizer together."""


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space, so that a text's ids are
    those of its words one after another. Each distinct word is tokenized once.

    ``limit`` bounds the words remembered, about 40 bytes each; beyond it the memory starts afresh.
    """

    def __init__(self, path_or_json: str, limit: int = 1_000_000):
        read = Tokenizer.from_str if path_or_json.lstrip().startswith("{") else Tokenizer.from_file
        self.tokenizer = read(path_or_json)
        self.mark = self._encode(MARK)
        if len(self.mark) != 1 or len(self._encode(" \n\t")):
            raise ValueError("the tokenizer must drop white space")
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words, and how many each has."""
        if any(MARK in word for word in words):
            each = [self._encode(word) for word in words]
            return np.concatenate(each), np.array([len(ids) for ids in each], dtype=np.int64)
        ids = self._encode(f" {MARK} ".join([*words, ""]))
        ends = np.flatnonzero(ids == self.mark[0])
        return ids[ids != self.mark[0]], np.diff(np.concatenate([[-1], ends])) - 1

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        words = find_words(column)
        hashes, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > self.limit:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[at] != hashes if len(self.known) else np.ones(len(hashes), dtype=bool))
        if len(new):
            data = words.data.tobytes()
            texts = [data[words.starts[k] : words.ends[k]].decode() for k in first[new].tolist()]
            marked = np.array([MARK in text for text in texts])
            ids, sizes, order = [], [], []
            for part in (np.flatnonzero(~marked), np.flatnonzero(marked)):
                if len(part):
                    found, n = self._words([texts[k] for k in part.tolist()])
                    ids.append(found)
                    sizes.append(n)
                    order.append(new[part])
            sizes, order = np.concatenate(sizes), np.concatenate(order)
            starts = np.cumsum(sizes) - sizes + len(self.ids)
            self.ids = np.concatenate([self.ids, *ids])
            # what is known stays sorted by hash; new words are put in between
            by_hash = np.argsort(order)
            place = at[order[by_hash]]
            self.known = np.insert(self.known, place, hashes[order[by_hash]])
            self.sizes = np.insert(self.sizes, place, sizes[by_hash])
            self.starts = np.insert(self.starts, place, starts[by_hash])
        at = np.searchsorted(self.known, hashes)[word]
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        gather = np.arange(total[-1]) - np.repeat(total[:-1] - self.starts[at], sizes)
        return self.ids[gather], np.diff(total[words.rows])


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def binary_lengths(n: int, longest: int) -> list[int]:
    """The powers of two, descending and at most ``longest``, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _pack(definition, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        task, dealt = TaskContext.get().partitionId(), np.zeros(64, dtype=np.int64)

        def deal(length: np.ndarray) -> np.ndarray:
            """The batch of each piece: task, length and a running number in one."""
            bits = np.frexp(length)[1].astype(np.int64) - 1
            number = np.empty(len(length), dtype=np.int64)
            for bit in np.unique(bits):
                same = bits == bit
                number[same] = dealt[bit] + np.arange(same.sum())
                dealt[bit] += same.sum()
            return ((task * 64 + bits) << 32) + number * length // max(BATCH_TOKENS, longest)

        for batch in batches:
            for at, texts in pieces(batch.column(1)):
                ids, counts = tokenizer.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, END_OF_DOCUMENT)
                counts = counts + 1
                lengths = [binary_lengths(n, longest) for n in counts.tolist()]
                pieces_of = np.array([len(each) for each in lengths])
                length = np.array([n for each in lengths for n in each], dtype=np.int64)
                end = np.cumsum(length)
                row = np.repeat(np.arange(len(counts)), pieces_of)
                begin = end - length - (np.cumsum(counts) - counts)[row]
                bounds = pa.array(np.concatenate([[0], end * 4]).astype(np.int32))
                tokens = pa.Array.from_buffers(
                    pa.binary(), len(length), [None, bounds.buffers()[1], pa.py_buffer(ids.astype("<u4").tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)).take(pa.array(row)),
                        pa.array(begin),
                        pa.array(length),
                        pa.array(counts[row]),
                        pa.array(deal(length)),
                        tokens,
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "batch_id", "tokens"],
                )

    return run


def pack_documents(documents: DataFrame, tokenizer: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of at most ``longest`` tokens, one row each.

    A document is its text's token ids and an end id; a null or empty text is the end id
    alone. ``tokenizer`` is the path of a tokenizer file on the driver. Returns doc_id,
    start (tokens of the document before this piece), length (a power of two),
    doc_tokens, batch_id (sequences of one batch have equal lengths), tokens (little-endian
    32-bit ids), sequence_id and offset (always 0). Repeated rows are packed as often as they
    are given.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = python_session().sparkContext.broadcast(file.read())
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, batch_id bigint, tokens binary"
    packed = documents.select("doc_id", "text").mapInArrow(_pack(definition, longest), schema)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def pack_sequences(documents: DataFrame) -> DataFrame:
    """Every piece of every document with its place, and the CRC-32 of its token ids."""
    return pack_documents(documents).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "batch_id"
    )
