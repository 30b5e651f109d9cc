"""Document operators against plain Python versions on small texts made up for the tests."""

import hashlib
import itertools
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from plantlake.llm import host_rules, language, mixing, near_dedup, packing, substring_dedup, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, fingerprint string"
VOCABULARY = "river stone über mañana light bridge winter ñandú paper glass élan market bread signal".split()


def made_up_text(random, n, words=VOCABULARY):
    gaps = [" ", " ", " ", "  ", "\n", "\t"]
    return "".join(w + gaps[random.integers(len(gaps))] for w in random.choice(words, n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd and empty texts, a hot source, a clashing column name."""
    random = np.random.default_rng(3)
    long = made_up_text(random, 3000, [f"w{k}" for k in range(900)])
    shared = made_up_text(random, 70, [f"s{k}" for k in range(400)])
    texts = [None, "", " \n\t", "one", "one two", "!!! 123", long, long, long[: len(long) // 2] + " changed " + long[len(long) // 2 :]]
    texts += [made_up_text(random, int(random.integers(1, 200))) for _ in range(30)]
    texts += [made_up_text(random, 60) + shared + made_up_text(random, 30) for _ in range(6)] + ["same line\nsame line\nother"] * 5
    found = [(k * 3, text, "en" if k % 2 else None, ["a", "a", "b", None, "ü"][k % 5], "x") for k, text in enumerate(texts)]
    return found + [found[8]]  # one row twice


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(frame, expected):
    assert Counter(tuple(row) for row in frame.collect()) == Counter(expected)


def test_near_duplicates(documents, rows, empty):
    prints = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    same(near_dedup.group_near_duplicates(documents), [(r[0], f"{prints[r[0]]:016x}", group[r[0]]) for r in rows])
    assert near_dedup.group_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_what_is_near(spark, distance):
    random = np.random.default_rng(distance)
    values = [int(v) for v in random.integers(-(1 << 62), 1 << 62, 20)]
    values += [v ^ (1 << int(random.integers(62))) ^ (1 << int(random.integers(62))) for v in values for _ in range(4)]
    links = near_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "f bigint"), distance).collect()

    def groups(pairs):
        group = {v: v for v in values}
        for _ in range(12):
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    near = [(a, b) for a in values for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    assert groups([tuple(link) for link in links]) == groups(near)


def test_repeated_passages(documents, rows, empty):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for doc_id in sorted(words):
        for k in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][k : k + 50]), doc_id)
    expected = []
    for doc_id, *_ in rows:
        own, gone = words[doc_id], set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < doc_id:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        expected.append((doc_id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(row[2] for row in expected) > 3000
    same(substring_dedup.deduplicate_passages(documents), expected)
    assert substring_dedup.deduplicate_passages(empty).count() == 0


def test_measures(documents, rows, empty):
    expected = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words, lines, twice = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
        counts = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        for k in range(len(words) - 4):
            if counts[tuple(words[k : k + 5])] > 1:
                twice.update(range(k, k + 5))
        symbols = sum(char in "#*$%&|<>" for char in text)
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(twice)))
    judged = host_rules.judge_by_host(documents)
    same(judged.select("doc_id", *host_rules.MEASURES), expected)
    assert judged.where("base_failed and kept").count() == 0
    assert host_rules.judge_by_host(empty).count() == 0


def test_host_verdicts(spark):
    """A host with nearly only failing documents goes, one with a single failure stays."""
    good = " ".join(f"word{k}" for k in range(40))
    texts = [("bad", "short")] * 60 + [("bad", good)] * 2 + [("good", good)] * 80 + [("small", "short")] + [("small", good)]
    found = host_rules.judge_by_host(spark.createDataFrame([(k, h, t) for k, (h, t) in enumerate(texts)], "doc_id int, source string, text string"))
    kept = {k for k, in found.where("kept").select("doc_id").collect()}
    assert kept == {k for k, (host, text) in enumerate(texts) if host != "bad" and text == good}


def test_mix(documents, rows, empty):
    first = sorted(map(tuple, mixing.mix_to_targets(documents).collect()))
    assert first == sorted(map(tuple, mixing.mix_to_targets(documents.repartition(2)).collect()))
    assert [(r[0], r[1]) for r in first] == sorted((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    assert all(taken <= 3 * size and (size == 0 or taken % size == 0) for _, size, _, _, taken in first)
    assert mixing.mix_to_targets(empty).count() == 0


def test_targets_share_the_excess(spark):
    sizes = {None: 500, "a": 1000, "b": 10, "c": 2000, "d": 30, "e": 4000, "f": 9}
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight, total = {s: k % 3 + 1 for k, s in enumerate(names)}, sum(sizes.values())
    capped = set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        level = rest / sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"))
    for source, _, target in found.collect():
        assert target == pytest.approx(3 * sizes[source] if source in capped else level * weight[source])


def test_sources_get_their_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 40 + 1).cast("int")).alias("text"),
    )
    mixed = mixing.mix_sources(rows).join(rows.select("doc_id", "source"), "doc_id")
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) <= 60
    copies = mixing.mixed_documents(rows).groupBy("doc_id").count()
    taken = mixing.mix_sources(rows).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("long"))
    assert copies.exceptAll(taken).count() == taken.exceptAll(copies).count() == 0


def test_packing_round_trip(documents, rows, empty):
    tokenizer = packing._tokenizer(open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8").read()).tokenizer
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        start = 0
        for length in packing.binary_lengths(len(ids), 2048):
            expected.append((doc_id, start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids)))
            start += length
        assert start == len(ids)
    packed = packing.pack_sequences(documents)
    same(packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"), expected)
    assert packed.select("sequence_id").distinct().count() == len(expected)
    batches = packed.groupBy("batch_id").agg(F.count_distinct("length").alias("lengths"), F.sum("length").alias("tokens")).collect()
    assert all(row["lengths"] == 1 and row["tokens"] <= packing.BATCH_TOKENS for row in batches)
    assert len(batches) < len(expected) / 2
    assert packing.pack_sequences(empty).count() == 0


def test_languages(spark, empty):
    random = np.random.default_rng(1)
    words = {"xx": "ba be bi bo bu".split(), "yy": "ka ke ki ko ku".split()}
    rows = [(k, made_up_text(random, 20, words[lang]), lang) for k, lang in enumerate(["xx", "yy"] * 40)]
    rows += [(100, None, "xx"), (101, "12 !?", "yy"), (102, "", None)]
    found = language.predict_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    for doc_id, held_out, predicted, score in found.collect():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == ("und" if doc_id >= 100 else rows[doc_id][2]) and 0 <= score <= 1
    assert language.predict_languages(empty).count() == 0
    unlabelled = language.predict_languages(spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string"))
    assert unlabelled.first()["lang_pred"] == "und"


@pytest.fixture(scope="module")
def offensive(spark):
    """Made-up texts in which 'grobble' and 'snurk' stand for offensive words."""
    random = np.random.default_rng(2)
    rows, labels = [], []
    for k in range(240):
        words = random.choice(VOCABULARY, 30).tolist()
        if k % 4 == 0:
            words[3], words[9] = ("grobble", "snurk") if k % 8 else ("snurk", "snurk")
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    disguised = ["9r0bble", "g r o b b l e", "grooobble", "g.r.o.b.b.l.e", "$nurk", "SNURK!!", "groobble", "snuurk", "grob ble", "sn urk.", "g rob ble", "river 2024 $5"]
    rows += [(1000 + k, f"light {word} bridge") for k, word in enumerate(disguised)] + [(2000, None), (2001, "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_toxicity(offensive, empty, spark):
    documents, labels = offensive
    found = {row["doc_id"]: row for row in toxicity.score_toxicity(documents, labels).collect()}
    assert len(found) == documents.count() and all(0 <= row["score"] <= 1 for row in found.values())
    toxic = {k for k, row in found.items() if row["predicted"]}
    assert toxic == {k for k in range(240) if k % 4 == 0} | set(range(1000, 1011))
    no_labels = labels.where("false")
    assert toxicity.score_toxicity(documents, no_labels).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_decoding_equals_trying_all_readings():
    random = np.random.default_rng(5)
    characters = np.log(random.dirichlet(np.ones(toxicity.SYMBOLS), toxicity.SYMBOLS**3)).astype(np.float32)

    def cost(parts):
        text, total = "".join(text for text, _ in parts) + " ", sum(cost for _, cost in parts)
        before = (0, 0, 0)
        for char in text:
            symbol = 0 if char == " " else ord(char) - 96
            if symbol or any(before):
                total += float(characters[np.ravel_multi_index(before, (toxicity.SYMBOLS,) * 3), symbol])
            before = (*before[1:], symbol) if symbol else (0, 0, 0)
        return total

    for word in ["b4$s", "a--b", "tt00l", "+1l+", "s.p*t", "aaa!b"]:
        best = max(itertools.product(*toxicity.lattice_of(word)), key=cost)
        assert toxicity.decode(toxicity.lattice_of(word), characters) == "".join(text for text, _ in best).strip()


@pytest.mark.parametrize("middle", ["+" * 1_000_000, "-" * 1_000_000, "+-" * 100_000, "4$1z" * 25_000], ids=["plus", "dash", "both", "mixed"])
def test_very_long_words_are_restored_in_linear_time(middle):
    characters = np.full((toxicity.SYMBOLS**3, toxicity.SYMBOLS), -3.0, dtype=np.float32)
    begun = time.monotonic()
    restored = toxicity.restore(f"total{middle}end", characters)
    assert restored.startswith("total") and restored.endswith("end")
    assert time.monotonic() - begun < 30
