"""Web pages and vectors: hand-made pages, archive round trips, brute-force neighbours."""

import hashlib
import io
import re
import tracemalloc
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlake.llm import main_text, nearest, web_archive

# a made-up page with everything that does not belong to its article
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>Other pages, and more.</a></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does. Accept them, please.</div>
<div class="layout"><div class="post">
<h1>Caf&eacute; &amp; bar</h1><p>First  paragraph, with <b>bold</b> text<br>and a break.
<p>Second one; it has an <a href="/y">inline link</a>, <script>var x = "</p>";</script>and goes on.
<ul><li>An item<li>Another item</ul><p>End.</p>
</div><aside>Related stories, many of them.</aside>
<section id="comments"><p>A reader says, at length, that all of this is wrong, and so on.</p></section></div>
<form><p>Subscribe now, it is free.</p><input name=a></form><footer><p>&copy; 2020, all rights reserved.</p></footer></body></html>"""


def test_article_text():
    assert main_text.extract(PAGE).split("\n\n") == [
        "Café & bar",
        "First paragraph, with bold text and a break.",
        "Second one; it has an inline link, and goes on.",
        "An item",
        "Another item",
        "End.",
    ]


@pytest.mark.parametrize("html, text", [("", ""), ("<p>", ""), ("plain text", "plain text"), ("<p>a<p>b", "a\n\nb"), ("<p>a, b, c and d.<ul><li>e</ul>", "a, b, c and d.\n\ne"), ("<nav>x</nav>", "")])
def test_small_pages(html, text):
    assert main_text.extract(html) == text


ARTICLE = "<h1>Title</h1><p>The first paragraph, as long as it has to be, is here.</p><p>The second one, too, says a few things.</p><p>The third ends it, at last.</p>"


@pytest.mark.parametrize(
    "before, after",
    [
        ('<div class="content with-sidebar">', '<div class="sidebar"><p>Other stories, and more.</p></div></div>'),
        ('<div id="sidebar-layout"><article>', '</article><div class="sidebar"><p>Other stories, and more.</p></div></div>'),
        ('<form id="aspnetForm"><div class="menu">Home, news</div><div>', '</div><div class="footer">All rights reserved.</div></form>'),
        ('<div class="post comments-open">', '<div class="comments"><p>A reader says, at length, that all of this is wrong.</p></div></div>'),
    ],
)
def test_marked_wrappers_keep_the_article(before, after):
    expected = re.sub("<.*?>", "\n", ARTICLE).split("\n")
    assert main_text.extract(f"<body>{before}{ARTICLE}{after}</body>").split("\n\n") == [text for text in expected if text]


LONG = "<p>A long paragraph, with all that one has to know, and then some more of it, follows here.</p>" * 12


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Title</h1><p>Lead.</p><div class=body>{LONG}</div></article>",
        f"<div><div class=post><h1>Title</h1><p>Lead.</p><div class=body>{LONG}</div></div></div>",
        f"<h1>Title</h1><p>Lead.</p><div class=body>{LONG}</div>",
        f"<div><h1>Title</h1><section><h2>Lead.</h2></section><section>{LONG[:95 * 2]}</section><section>{LONG[95 * 2:]}</section></div>",
        f"<article><h1>Title</h1><section><p>Lead.</p></section><section>{LONG}</section></article>",
        f"<h1>Title</h1><h2>Lead.</h2><section>{LONG[:95 * 5]}</section><section>{LONG[95 * 5:]}</section>",
    ],
)
def test_title_lead_and_short_sections_stay(page):
    expected = ["Title", "Lead.", *re.findall("<p>(.*?)</p>", LONG)]
    assert main_text.extract(f"<html><body><div><ul><li>Home<li>News</ul></div>{page}<div>Imprint</div></body></html>").split("\n\n") == expected


@pytest.mark.parametrize(
    "before,after,kept",
    [
        ("<header><h1>Title</h1></header>", "", "Title"),
        ("<div class='post-header'><h1>Title</h1></div>", "", "Title"),
        ("<header><span>By nobody</span></header>", "", None),
        ("", "<div class='share-price'><p>The price of a share rose, they say, by a tenth in one day.</p></div>", "The price of a share rose, they say, by a tenth in one day."),
        ("", "<div class='share-buttons'><p>Tell your friends, your family, and everybody else, about this.</p></div>", None),
    ],
)
def test_parts_of_an_article(before, after, kept):
    found = main_text.extract(f"<body><article>{before}{ARTICLE}{after}</article></body>").split("\n\n")
    plain = main_text.extract(f"<body>{ARTICLE}</body>").split("\n\n")
    assert found == ([kept] if kept and before else []) + plain + ([kept] if kept and after else [])


def test_deeply_nested_elements():
    tracemalloc.start()
    depth = 100_000
    text = main_text.extract(f"<body>{'<div>' * depth}{ARTICLE}{'</div>' * depth}</body>")
    assert text == main_text.extract(f"<body>{ARTICLE}</body>")
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_paragraphs_in_widgets():
    page = "".join(f'<div class="text-widget">{part}</div>' for part in re.findall("<(?:h1|p)>.*?</(?:h1|p)>", ARTICLE))
    assert main_text.extract(f"<body><div>{page}</div></body>") == main_text.extract(f"<body>{ARTICLE}</body>")


def test_long_replies_and_notices_are_no_article():
    replies = '<div class="comments">' + "<p>A reader says, at length, that all of this, every word, is wrong.</p>" * 20 + "</div>"
    assert main_text.extract(f"<body><div>{ARTICLE}</div>{replies}</body>") == main_text.extract(f"<body>{ARTICLE}</body>")
    notice = '<div class="cookie-notice"><p>We use cookies, as everyone does. Accept them, please.</p></div>'
    assert main_text.extract(f"<body><article><h1>Short</h1></article>{notice}</body>") == "Short"
    assert main_text.extract(f"<body><div id=root></div>{notice}</body>") == ""


def test_pages_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id bigint, url string, html string")
    found = main_text.extract_pages(rows).collect()
    assert sorted(row["n_chars"] for row in found) == [0, 0, len(main_text.extract(PAGE))]
    assert main_text.extract_pages(rows.where("false")).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    large = "<p>" + "é" * 600
    rows = [(1, "http://a/1", large), (5, "http://a/5\r\nX: y", large), (3, None, large), (4, "u", "small"), (6, "u", "small"), (7, "", None)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archive_round_trip(pages, tmp):
    archives = web_archive.write_archives(pages, f"{tmp}/archives", date="2020-01-01T00:00:00Z")
    found = {row["page_id"]: row for row in web_archive.read_records(web_archive.record_index(archives)).collect()}
    for page_id, _, html in pages.collect():
        data, row = (html or "").encode(), found.pop(page_id)
        assert row["payload_digest"] == hashlib.sha1(data).hexdigest() and row["payload_bytes"] == len(data)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 5) if page_id in (1, 3) else ("response", None))
        assert row["payload"] == (None if page_id in (1, 3) else data)
    assert not found
    assert web_archive.archive_pages(pages.where("false")).count() == 0


def test_several_tasks_read_archives(spark, tmp):
    rows = spark.range(64).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 900) as html")
    archives = web_archive.write_archives(rows.repartition(8), tmp)
    assert archives.count() == 8
    records = web_archive.read_records(web_archive.record_index(archives))
    assert records.select(F.spark_partition_id()).distinct().count() > 2 and records.count() == 64


def test_a_changed_byte_is_an_error():
    payload = b"x" * 2000
    record = web_archive.warc_record(1, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2026-01-01T00:00:00Z")
    assert web_archive.parse_record(record)["payload_bytes"] == 2000
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parse_record(record.replace(b"xxxx", b"xxyx", 1))


def test_zip_directories(monkeypatch):
    """Members of ordinary and of ZIP64 archives lie where the directory says."""
    for wide in (False, True):
        if wide:
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            package.comment = b"a comment"
            package.writestr("a.txt", b"first member")
            package.writestr("packed.txt", b"x" * 1000, zipfile.ZIP_DEFLATED)
            package.writestr("ü.txt", b"second member")
        members = web_archive.stored_members(file)
        data = file.getvalue()
        assert {m.name: data[m.offset : m.offset + m.size] for m in members} == {"a.txt": b"first member", "ü.txt": b"second member"}
    with pytest.raises(ValueError):
        web_archive.stored_members(io.BytesIO(b"no archive"))


def brute_force(rows, k):
    for query, q in rows:
        if query % 20 == 0:
            near = sorted((-float(np.dot(q, v)), other) for other, v in rows if other != query)[:k]
            yield query, [other for _, other in near]


def test_neighbours(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((12, 16))
    vectors = [(k, (centres[k % 12] + 0.4 * random.standard_normal(16)).tolist()) for k in range(1500)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15), (2080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>").repartition(4)
    found = {}
    for row in nearest.search_embeddings(table).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    single = [(k, np.array(v, dtype=np.float32).astype(float)) for k, v in vectors]
    expected = dict(brute_force(single, 20))
    assert found.keys() == expected.keys() and all(len(near) == 20 for near in found.values())
    assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_few_and_equal_vectors(spark):
    """Fewer others than asked for: all come back; ties go to the smaller id."""
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(8)], "vec_id bigint, embedding array<double>")
    found = [tuple(row) for row in nearest.search_embeddings(table).orderBy("rank").collect()]
    assert found == [(0, rank, rank, 5.0) for rank in range(1, 8)]
    assert nearest.search_embeddings(table.where("false")).count() == 0
