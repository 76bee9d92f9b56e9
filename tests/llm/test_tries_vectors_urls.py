"""Conversation tries, whitening and URL filters against plain versions on small tables with odd rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from equimap.llm import prefix_trie, url_filter, whitening
from equimap.llm.common import Scratch

TURNS = "conv_id long, turn long, role string, text string, depth string, a string"


def plain_trie(convs):
    """All nodes with their totals, from the list of members of every prefix."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]].append(node)
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(
        ",".join(map(str, sorted(c for c in m if len(convs[c]) == len(n)))).encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_matches_a_plain_one(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    rnd = random.Random(band)
    # Chat turns made up for the test.
    convs = {c: [(rnd.choice("ua"), rnd.choice(["x", "yy", "é", ""])) for _ in range(rnd.choice([0, 1, 2, 5, 9]))] for c in range(60)}
    convs[100] = [("u", "x")] * 40
    convs[101] = convs[100][:37] + [("a", "end")]
    rows = [(c, i, r, t, "z", "z") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS)
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()
    assert {tuple(r) for r in found} == plain_trie(convs) and len(found) == len(plain_trie(convs))


def test_trie_of_odd_turns(spark):
    # Chat turns made up for the test: nulls, a repeated row, a row without a conversation.
    rows = [(1, None, None, None), (1, 5, "u", "b"), (1, 5, "u", "b"), (2, 0, "", ""), (None, 1, "u", "x"), (2, 9, "u", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    convs = {1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", ""), ("u", "b")]}
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == plain_trie(convs)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_one_long_conversation_is_numbered_over_many_tasks(spark):
    turns = spark.range(5000).select(F.expr("id % 7 div 6").alias("conv_id"), (-F.col("id")).alias("turn"))
    numbered = prefix_trie.number_turns(turns, [], Scratch(spark, "test")).collect()
    for conv in (0, 1):
        own = sorted((r.turn, r.position) for r in numbered if r.conv_id == conv)
        assert [p for _, p in own] == list(range(1, len(own) + 1))


def test_whitening_equals_a_plain_solution(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    odd = [(None, vectors[0].tolist()), (900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6),
           (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>")
    rows, fit, error = whitening.fit_and_whiten(df, 4)
    used = np.vstack([vectors, vectors[:1]])
    centred = used - used.mean(axis=0)
    values = np.sort(np.linalg.eigvalsh(centred.T @ centred / len(used)))[::-1][:4]
    found = {r.vec_id: r.whitened for r in rows.collect()}
    whitened = np.array([found[i] for i in [*range(300), None]])
    assert len(found) == 301 and fit.n == 301 and error < 1e-9
    assert np.allclose(fit.variances, values) and np.allclose(whitened.T @ whitened / 301, np.eye(4), atol=1e-9)
    assert np.allclose(whitened, centred @ fit.matrix)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, vector array<double>")
    rows, fit, _ = whitening.fit_and_whiten(same)
    assert [r.whitened for r in rows.collect()] == [[], []] and fit.n == 2
    assert whitening.fit_and_whiten(same.limit(0))[0].count() == 0


def test_rules_decide_first(spark):
    urls = ["http://a.COM/x", "https://shop.example.com/en/1?q=/fr/", "http://www.example.com/en/", "http://net/es/", "http://xnet/es/",
            "http://example.com", "http://u://b.net/fr/#x", None, "", "no host", "http://a.net?x=/es/", "http://com/", "é://ÉA.net/es/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert len(rows) == len(urls) and all(r.verdict in ("allow", "block") for r in rows)
    assert found == {
        0: ("a.com", "/x", "com/"), 1: ("shop.example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/", "www.example.com/en/"),
        3: ("net", "/es/", "net/es/"), 4: ("xnet", "/es/", None), 5: ("example.com", "", None), 6: ("u:", "//b.net/fr/", None),
        7: ("", "", None), 8: ("", "", None), 9: ("", "", None), 10: ("a.net", "", None), 11: ("com", "/", "com/"), 12: ("Éa.net", "/es/", "net/es/")}
    assert {r.page_id: r.verdict for r in rows if r.rule} == {0: "allow", 1: "block", 2: "allow", 3: "block", 11: "allow", 12: "block"}


def test_model_tells_unseen_urls_apart(spark):
    rnd = random.Random(3)

    def url(bad):
        """Made up for the test: unwanted URLs are long, with many digits and parameters."""
        host = f"{'track' if bad else 'site'}{rnd.randint(1, 99)}.{rnd.choice(['org', 'io'])}"
        return (f"http://{host}/{rnd.getrandbits(80)}?a={rnd.random()}&b={rnd.random()}" if bad
                else f"http://{host}/{rnd.choice(['news', 'about', 'blog'])}/{rnd.choice(['today', 'team'])}")

    def table(n):
        rows = [(url(k % 4 > 0), k % 4 > 0) for k in range(n)]
        df = spark.createDataFrame(rows, "url string, blocked boolean")
        return df.withColumns({"host": url_filter.url_host(F.col("url")), "path": url_filter.url_path(F.col("url"))})

    model = url_filter.fit_url_model(table(400))
    held_out = model.judge(table(200).select("url", "host", "path", "blocked"))
    assert held_out.where("blocked = model_blocks").count() >= 195
    assert url_filter.fit_url_model(table(40).where("blocked")).judge(table(8)).where("model_blocks").count() == 8
    assert url_filter.fit_url_model(table(4).limit(0)).judge(table(8)).where("model_blocks").count() == 0


def test_entropy_of_known_texts(spark):
    url = F.col("url")
    entropy = url_filter.lexical_features(url, url, url)["entropy"]
    rows = spark.createDataFrame([("aabb",), ("abcd",), ("",), ("aaaa",)], "url string").select("url", entropy.alias("e")).collect()
    assert {r.url: round(r.e, 9) for r in rows} == {"aabb": 1.0, "abcd": 2.0, "": 0.0, "aaaa": 0.0}
