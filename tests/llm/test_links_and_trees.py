"""Prefix trees, near vectors and spelling variants against brute-force versions on small
rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantlake.llm.components import connected_components
from plantlake.llm import blocks, prefix_trie, spelling, vector_dedup


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: shared beginnings, ties, null parts, one very long conversation and repeated rows."""
    random = np.random.default_rng(1)
    rows = []
    for conv in [*range(0, 240, 3), 700, 712, 100]:
        for turn in range(int(random.integers(1, 9))):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], f"t{random.integers(2)} {'é' * int(random.integers(3))}"))
    rows += [(6, None, None, "first"), (6, None, "user", None), (9, 2, "user", "tie"), (9, 2, "user", "also")]
    rows += [(300, turn, "user", "again") for turn in range(2500)]
    return rows + rows[:5]


def tree_of(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(found)] for conv, found in own.items()}
    built = {}
    for conv, found in own.items():
        borrowed = zlib.crc32(str(conv).encode()) % 6
        built[conv] = tuple(own.get(conv - conv % 100, [])[:borrowed] + found[borrowed:])
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(built):
        for depth in range(len(built[conv]) + 1):
            members[built[conv][:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]].append(node)
    for node, found in members.items():
        ends = ",".join(str(conv) for conv in found if len(built[conv]) == len(node))
        above = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield (found[0], len(node), above, len(found), len(children[node]), leaves[node], saved[node], digest)


@pytest.mark.parametrize("in_one_task", [200, 1 << 17])
def test_prefix_tree(spark, turns, in_one_task):
    rows = spark.createDataFrame([(*row, "x") for row in turns], "conv_id bigint, turn bigint, role string, text string, node string")
    found = Counter(map(tuple, prefix_trie.share_prefixes(rows.repartition(4), in_one_task).collect()))
    assert found == Counter(tree_of(turns))
    assert prefix_trie.share_prefixes(rows.limit(0)).count() == 0


def test_digest_of_very_many_ids(spark):
    ids = range(-5, 60_000)
    ends = spark.createDataFrame([(7, 8, k) for k in ids] + [(7, 9, 4), (0, 0, 1)], "one bigint, two bigint, conv_id bigint").repartition(6)
    found = {(row["one"], row["two"]): row["ends_sha256"] for row in prefix_trie.end_digests(ends).collect()}
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found == {(7, 8): digest(ids), (7, 9): digest([4]), (0, 0): digest([1])}


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 40)  # large groups meet in several blocks
    random = np.random.default_rng(2)
    centres = random.standard_normal((12, 24))
    vectors = [centres[k % 12] + random.standard_normal(24) * 0.13 * (k % 3) for k in range(200)]
    vectors += [centres[0] + random.standard_normal(24) * 0.05 for _ in range(150)] + [vectors[3], 2 * vectors[3]]
    rows = [(k * 2, [float(x) for x in v], [1, 1, 2, None][k % 4]) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] * 24, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1001 + k, v, 1) for k, v in enumerate(odd)] + [rows[4]]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "vec_id bigint, embedding array<double>, label int, key int")

    def linked(a, b):
        if rows[a][2] is None or rows[a][2] != rows[b][2]:
            return False
        one, two = rows[a][1], rows[b][1]
        if not one or not two or len(one) != len(two) or None in one + two or not np.isfinite(one + two).all() or not any(one) or not any(two):
            return False
        return np.dot(one, two) / np.linalg.norm(one) / np.linalg.norm(two) >= 0.93

    near = {a: [b for b in range(len(rows)) if a != b and linked(a, b)] for a in range(len(rows))}
    group = {a: rows[a][0] for a in near}
    for _ in range(10):
        group = {a: min([group[a], *(group[b] for b in near[a])]) for a in near}
    expected = Counter((rows[a][0], len(near[a]), group[a], rows[a][0] == group[a]) for a in near)
    assert max(map(len, near.values())) > 60
    assert Counter(map(tuple, vector_dedup.link_near_vectors(frame.repartition(5)).collect())) == expected
    assert vector_dedup.link_near_vectors(frame.limit(0)).count() == 0


def test_most_pairs_at_the_least_angle_share_a_filter():
    random = np.random.default_rng(3)
    one = random.standard_normal((2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = random.standard_normal(one.shape)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    filters = vector_dedup.Filters(64, 1500)
    a, b = filters.decode(one), filters.decode(0.93 * one + math.sqrt(1 - 0.93**2) * other)
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.995


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)
    random = np.random.default_rng(4)
    base = ["harbour", "fishing", "Château", "ÉLÉGANCE", "separate", "necessary", "aaaaaaa", "b" * 5000, "market"]
    words = []
    for word in base:
        words += [word] * 300
        for _ in range(40):
            at, letter = int(random.integers(len(word))), "aeiouxé"[random.integers(7)]
            changed = [word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]
            words += [changed[random.integers(3)]] * int(random.integers(1, 25))
    random.shuffle(words)
    texts = ["-".join(words[k : k + 40]) for k in range(0, len(words), 40)] + [None, "", "1 2", "x" * 9]
    rows = [(k, text, "w") for k, text in enumerate(texts)] + [(3, texts[3], "w")]

    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            counts[word[: mark % len(word)] + word[mark % len(word) + 1 :] if mark % 31 == 0 else word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if a == b or len(b) - len(a) > 1:
            return False
        k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]

    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, word string").repartition(3)
    found = spelling.spelling_variants(documents).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert sum(row["form"] is not None for row in found) > 50
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_every_two_rows_of_a_key_meet_once(spark):
    rows = spark.range(700).selectExpr("case when id < 400 then 1 else id div 3 end as key", "id")
    met = Counter()
    for row in blocks.paired_blocks(rows, "id", 50).groupBy(*blocks.BLOCK).agg({"id": "collect_list", "part": "collect_list"}).collect():
        found = list(zip(row["collect_list(id)"], row["collect_list(part)"]))
        met.update((a, b) for a, p in found for b, q in found if a < b and (p != q or row["first"] == row["second"]))
    keys = {row["id"]: row["key"] for row in rows.collect()}
    assert met == Counter((a, b) for a in keys for b in keys if a < b and keys[a] == keys[b])


def test_components_of_a_star_and_a_chain(spark):
    """One node with most of the links, a long chain, loops and repeated links."""
    star = [(7, 1000 + k) for k in range(3000)]
    chain = [(k + 1, k) for k in range(100, 160)]
    edges = spark.createDataFrame(star + chain + star[:5] + [(5, 5), (1003, 1004)], "a bigint, b bigint")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {**{b: 7 for _, b in star}, **{k: 100 for k in range(101, 161)}}
