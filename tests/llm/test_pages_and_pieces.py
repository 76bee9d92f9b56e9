"""Web archives, visible text and piece encoding."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from equimap.llm.html_text import page_text, visible_text
from equimap.llm.pieces import PieceIndex, decode_pieces, encode_pieces, piece_model_file
from equimap.llm.warc import (
    CAPTURE_COLUMNS, LARGE_PAGE, LoserTree, merge_captures, merge_runs, read_archives, write_archives,
)


def test_archives_round_trip(spark, tmp_path):
    big, other = "<p>é</p>" * 300, "WARC/1.1\r\n\r\n" * 100
    rows = [(1, "http://b.example/x", big), (2, "http://a.example/", None), (3, None, "small"), (4, "http://a.example/", "small"),
            (5, "http://b.example/x", big), (9, "http://b.example/x", big), (6, "https://www.a.example/\n?q", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured_at", F.timestamp_seconds(1_700_000_000 - F.col("page_id"))).repartition(3)
    write_archives(pages, str(tmp_path / "warc"))
    merged = merge_captures(read_archives(spark, str(tmp_path / "warc"))).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in merged] == sorted((r.url_key, r.captured_at, r.page_id) for r in merged)
    found = {r.page_id: r for r in merged}
    assert len(merged) == 7
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload) and found[page].payload_digest == hashlib.sha1(payload).hexdigest()
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {1: 9, 5: 9}


def test_empty_archives(spark, tmp_path):
    nothing = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    write_archives(nothing, str(tmp_path / "warc"))
    assert merge_captures(read_archives(spark, str(tmp_path / "warc"))).count() == 0


def test_large_pages_and_repeated_rows(spark, tmp_path):
    rows = [(i, "http://a.example/", "x" * (LARGE_PAGE + i % 2)) for i in range(25)] + [(30, "http://a.example/", "s")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured_at", F.lit(None).cast("timestamp")).coalesce(1)
    write_archives(pages, str(tmp_path / "warc"))
    merged = merge_captures(read_archives(spark, str(tmp_path / "warc"))).collect()
    assert [r.page_id for r in merged] == [*range(25), 30, 30]
    assert [r.refers_to for r in merged] == [*(24 - i % 2 for i in range(23)), None, None, None, None]


def test_runs_merge_in_any_order_of_arrival():
    rnd = random.Random(2)
    rows = [{**dict.fromkeys(CAPTURE_COLUMNS, ""), "url_key": rnd.choice("abc"), "captured_at": str(rnd.randint(0, 5)),
             "page_id": i, "archive": f"f{i % 4}", "offset": i} for i in range(500)]
    order = lambda r: (r["url_key"], r["captured_at"], r["page_id"])
    runs = [sorted(rows[k::7], key=order) for k in range(7)]
    merged = [r for batch in merge_runs(pa.RecordBatch.from_pylist(run) for run in runs) for r in batch.to_pylist()]
    assert merged == sorted(rows, key=order) and list(merge_runs(iter([]))) == []


def test_loser_tree_merges_any_number_of_runs():
    rnd = random.Random(1)
    for n in range(9):
        runs = [sorted((rnd.randint(0, 9), k) for _ in range(rnd.randint(0, 12))) for k in range(n)]
        assert list(LoserTree([iter(r) for r in runs], lambda row: row)) == sorted(x for r in runs for x in r)


def test_layout_of_a_page():
    html = """<title>no</title><h1>Head  line</h1><p>One <b>two</b>.<p>Three<br>four
    <ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Count<tr><td>Fig, long<td>12</table>
    <div hidden>no</div><span style="display: none">no</span><script>"<p>no</p>"</script>end &amp; <pre>
a  b
 c</pre>"""
    assert visible_text(html) == (
        "Head line\n\nOne two.\n\nThree\nfour\n\n- a\n- b\n  1. x\n  2. y\n\nName       Count\nFig, long  12\n\nend &\n\na  b\n c")


def test_odd_pages():
    assert visible_text(None) is None and visible_text("") == "" and visible_text("<script>x") == ""
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert visible_text("</p></div>a<td>b</b>c<!-- x") .startswith("a")
    assert visible_text("<table><td>1<td>2<tr><td colspan=2>wide") == "1  2\nwide"


@pytest.mark.parametrize("html, text", [
    ("<table><colgroup><col><tr><td>x<td>y</table>z", "x  y\n\nz"),
    ("<table><caption>T<tr><td>x<td>y</table>z", "T\nx  y\n\nz"),
    ("<table><form><tr><td>x<td>y</form><tr><td>long<td>w</table>z", "x     y\nlong  w\n\nz"),
    ("<table><tr><form><td>x<td>y</form></table>z", "x  y\n\nz"),
    ("a<tr><td>x<td>y<tr><td>v</tr>z", "a\nx  y\nv\nz"),
    ("<div>a<tbody><tr><td>x<td>y<tr><td>long<td>w</tbody>z</div>", "a\nx     y\nlong  w\nz"),
    ("<table><caption>T<tbody><tr><td>x</table>", "T\nx"),
    ("<table><colgroup><col><td>x<td>y</table>", "x  y"),
    ("<table><font><tr><td>x</font><td><table><caption>T<tr><td>in</table><td>y</table>", "x  T   y\n   in"),
    ("<table><tr><td>x<template><tr><td>no</template><noscript><td>no</noscript><td>y</table>", "x  y"),
])
def test_table_rows_are_kept_whatever_stands_around_them(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<pre><code><span>def</span> f():\n    <b>if</b> x:\n        return 1\n\n    y\n</code></pre>after",
     "def f():\n    if x:\n        return 1\n\n    y\n\nafter"),
    ("<pre>\n  x</pre>", "  x"),
    ("<table><tr><td rowspan=2>aa<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "aa  b  c\n    d  e\nf   g  h"),
    ("<table><tr><td colspan=2>wide header<td>z<tr><td>1<td>2<td>3</table>", "wide header  z\n1  2         3"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>", "yes"),
    ("<ol start=5><li>a<li>b<li value=9>c</ol>", "5. a\n6. b\n9. c"),
    ("a<br> <br>b", "a\n\nb"),
])
def test_layout_details(html, text):
    assert visible_text(html) == text


def test_page_text_column(spark):
    rows = [(1, "<p>a"), (None, None), (3, ""), (1, "<p>a")]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", page_text("html"))
    assert [tuple(r) for r in df.select("page_id", "text").collect()] == [(1, "a"), (None, None), (3, ""), (1, "a")]
    assert df.limit(0).count() == 0


def test_piece_ids_equal_the_library():
    index, library = PieceIndex(piece_model_file(), max_words=500), sentencepiece.SentencePieceProcessor(
        model_file=piece_model_file())
    rnd = random.Random(2)
    # Random text made up for the test: spaces in a row, characters outside the vocabulary, line breaks.
    texts = ["".join(rnd.choices([*"aeé tn中😀\n\t▁.,x", "the ", "ing", "  "], k=rnd.randint(0, 40))) for _ in range(3000)]
    for at in range(0, 3000, 500):
        ids = index.encode_batch(texts[at:at + 500])
        assert [np.frombuffer(i, "<i4").tolist() for i in ids] == library.encode(texts[at:at + 500])


def test_pieces_decode_to_the_text(spark):
    texts = [(1, "Plain text, in two lines.\nYes."), (2, None), (3, ""), (4, "long " * 20_000), (None, " 😀 x "), (1, "a")]
    encoded = encode_pieces(spark.createDataFrame(texts, "doc_id long, text string"), piece_model_file())
    decoded = decode_pieces(encoded, piece_model_file()).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in decoded) == sorted((i or 0, t or "") for i, t in texts)
    assert [r.ids for r in decoded if r.doc_id in (2, 3)] == [None, []]
