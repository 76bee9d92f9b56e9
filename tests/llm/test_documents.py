"""Text operators against brute-force versions on small tables with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equimap.llm import line_dedup, packing, quality_rules, sharding, simhash, token_files, winnowing
from equimap.llm.common import Scratch
from equimap.llm.components import connect
from equimap.llm.tokens import END_ID, WordIds, word_tokenizer_file

SCHEMA = "doc_id long, text string, rank int, `_group` string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns named like internal ones."""
    words = random.Random(1).choices(["alpha", "Beta,", "gamma.", "délta", "x"], k=30_000)
    rows = [(1, "one two three four five six seven eight nine ten eleven", 1, "a"), (2, None, None, None), (3, "", 2, "b"),
            (None, "a text without an id " * 3, 3, "c"), (4, " ".join(words), 4, "d"), (5, "\n \t\n", 5, "e"),
            (6, "same text here", 6, "f"), (6, "same text here", 6, "f"), (7, "same text here", 7, "g")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_facts_by_hand():
    facts = quality_rules.TextFacts("a b c d e x\na b c d e\n\n#y\n#y")
    assert (facts.n_words, facts.word_chars, facts.n_symbols, facts.n_dup_lines, facts.n_repeat_words) == (13, 15, 2, 1, 10)


def test_repeated_words_match_a_plain_count():
    rnd = random.Random(2)
    for _ in range(300):
        words = rnd.choices("abc", k=rnd.randint(0, 30))
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.TextFacts(" ".join(words)).n_repeat_words == len(covered)


def test_kept_documents_pass_every_rule(odd, nothing):
    judged = quality_rules.judge_quality(odd).collect()
    assert len(judged) == 9 and judged[0].asDict()["_group"] == "a"
    for row in judged:
        passes = not any(rule.rejects(quality_rules.TextFacts(row.text or "")) for rule in quality_rules.RULES)
        assert (row.rejected_by is None) == passes
    assert quality_rules.keep_good_documents(nothing).columns == nothing.columns
    assert quality_rules.keep_good_documents(nothing).count() == 0


def first_copies(docs, min_words):
    """Texts without later copies of line runs, by looking at every run of every document."""
    lines = {i: [x for x in text.split("\n") if x.split()] for i, text in docs}
    first, dropped = {}, {i: set() for i in lines}
    for i in sorted(lines):
        for start in range(len(lines[i])):
            for end in range(start + 1, len(lines[i]) + 1):
                run = tuple(lines[i][start:end])
                if sum(len(x.split()) for x in run) >= min_words:
                    at = first.setdefault(run, (i, start))
                    if at != (i, start):
                        dropped[i].update(range(max(start, at[1] + end - start) if at[0] == i else start, end))
    return {i: [x for k, x in enumerate(lines[i]) if k not in dropped[i]] for i in lines}


@pytest.mark.parametrize("min_words", [1, 5, 9])
def test_line_runs_match_brute_force(spark, min_words):
    rnd = random.Random(min_words)
    docs = [(i, "\n".join(rnd.choices(["a b c", "d e", "f", "g h i j", "k", ""], k=rnd.randint(0, 9)))) for i in range(25)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words).collect()
    assert {r.doc_id: [x for x in r.text.split("\n") if x] for r in out} == first_copies(docs, min_words)


def test_a_line_that_most_documents_have(spark):
    common = "read more here"  # in every document
    docs = [(i, "\n".join([common, f"own {i % 900}", common] if i % 3 else [common])) for i in range(1500)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: [x for x in r.text.split("\n") if x] for r in out} == first_copies(docs, 4)


def test_line_dedup_keeps_every_row(odd, nothing):
    out = line_dedup.keep_first_runs(odd)
    assert out.columns == odd.columns and out.count() == 9 and out.where("text IS NULL").count() == 1
    assert line_dedup.keep_first_runs(nothing).count() == 0


def test_word_cache_equals_the_tokenizer():
    whole, words = Tokenizer.from_file(word_tokenizer_file()), WordIds(word_tokenizer_file(), max_words=50)
    rnd = random.Random(3)
    for _ in range(2000):
        # Random characters made up for the test, with the tokenizer's own special token among them.
        text = "".join(rnd.choices([*"aÉé ßİΣς.,'s\t\n中½KÅ", "<|endoftext|>"], k=rnd.randint(0, 25)))
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def document_ids(text):
    return Tokenizer.from_file(word_tokenizer_file()).encode(text or "", add_special_tokens=False).ids + [END_ID]


def test_pieces_hold_every_id_once(odd, nothing):
    pieces = packing.pack_documents(odd.where("doc_id IS NULL OR doc_id <> 6"), word_tokenizer_file()).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc.setdefault(p.doc_id, []).extend(p.ids)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.length == len(p.ids) <= 4096 and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    assert by_doc == {r.doc_id: document_ids(r.text) for r in odd.collect() if r.doc_id != 6}
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert sum(places[-1]) <= 4096
    assert packing.pack_documents(nothing, word_tokenizer_file()).count() == 0


def test_bins_respect_every_limit():
    rng = np.random.default_rng(4)
    demand = np.column_stack([rng.integers(1, 100, 500), np.ones(500, int), rng.integers(0, 60, 500)])
    limits = np.array([100, 4, 60])
    bins = packing.place_in_bins(demand, limits)
    loads = np.array([demand[bins == b].sum(axis=0) for b in range(bins.max() + 1)])
    assert (loads <= limits).all() and (loads[:, 0] > 0).all()
    with pytest.raises(ValueError):
        packing.place_in_bins(np.array([[101, 1, 1]]), limits)


def test_token_files_round_trip(spark, odd, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_files(odd, folder, word_tokenizer_file())
    files = token_files.read_token_files(spark, folder)
    assert sorted((r.doc_id or 0, r.ids) for r in files.collect()) == sorted(
        (r.doc_id or 0, document_ids(r.text)) for r in odd.collect())
    digests = token_files.token_digests(files, Scratch(spark, "test")).orderBy("start").collect()
    assert [r.start for r in digests] == np.cumsum([0, *[r.n_tokens for r in digests]])[:-1].tolist()
    assert [r.doc_id or 0 for r in digests] == sorted(r.doc_id or 0 for r in digests)
    assert files.where("doc_id = 4").count() == 1


def test_shards_are_even_and_slots_gapless(spark, odd, nothing):
    docs = odd.select("doc_id", "text").union(spark.range(10, 3000).select(
        "id", F.expr("repeat(concat('w', id % 700, ' '), int(id % 40))")))
    rows = sharding.assign_shards(docs, 8).collect()
    assert len(rows) == docs.count()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(len(s) for s in slots.values()) < 1.1 * len(rows) / 8
    assert sharding.assign_shards(nothing, 8).count() == 0


def test_copies_share_a_shard_unless_they_exceed_it(spark):
    docs = spark.range(2000).select(
        F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"),
        F.expr("CASE WHEN id < 800 THEN 'a third and more of all rows' WHEN id < 850 THEN 'half of a shard' "
               "WHEN id < 900 THEN NULL ELSE concat('text number ', id div 3) END").alias("text"))
    rows = sharding.assign_shards(docs, 8).collect()
    shards, sizes = {}, [0] * 8
    for r in rows:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
        sizes[r.shard] += r.size
    split = [s for s in shards.values() if len(s) > 1]
    assert len(rows) == 2000 and len(split) == 1 and len(split[0]) <= 5
    assert max(sizes) < 1.1 * sum(sizes) / 8


def test_near_fingerprints_are_all_linked(spark):
    rnd = random.Random(5)
    marks = [rnd.getrandbits(64) for _ in range(60)]
    marks += [m ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for m in marks for _ in range(5)]
    signed = sorted({m - 2**64 if m >> 63 else m for m in marks})
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    df = spark.createDataFrame([(m,) for m in signed], "mark long")
    for segments in (2, 3, 5):
        assert {tuple(r) for r in simhash.link_fingerprints(df, 4, segments).collect()} == want


def test_fingerprint_of_few_words_and_case():
    import xxhash

    assert simhash.fingerprint("") == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One\tTWO") % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_groups_keep_one_document(odd, nothing):
    groups = {(r.doc_id, r.component_id) for r in simhash.group_near_copies(odd).collect()}
    assert {(6, 6), (7, 6), (2, 2), (3, 2), (5, 2), (None, None)} <= groups
    kept = simhash.keep_one_of_each_group(odd)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4, 6, 6] and kept.columns == odd.columns
    assert simhash.keep_one_of_each_group(nothing).count() == 0


def test_a_copy_takes_no_other_row_of_its_id_along(spark):
    copied, other, third = ("".join(f"{w}{i} " for i in range(30)) for w in "abc")
    rows = [(1, copied), (None, copied), (None, other), (5, copied), (5, third), (7, third)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, copied), (None, other), (5, third)} and len(kept) == 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = connect(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    roots = {r.node: r.root for r in found}
    assert all(roots[i] == 0 for i in range(1, 41)) and all(roots[i] == 100 for i in range(101, 160))


def test_winnowing_selects_window_minima(spark, odd):
    k, w = winnowing.GRAM_WORDS, winnowing.WINDOW_GRAMS
    text = " ".join(random.Random(6).choices("abcd", k=200))
    grams = spark.createDataFrame([(i, *text.split()[i:i + k]) for i in range(200 - k + 1)], "i int, a string, b string, c string")
    hashes = [r.h for r in grams.select("i", (F.xxhash64("a", "b", "c")).alias("h")).orderBy("i").collect()]
    hashes = [h >> winnowing.POSITION_BITS for h in hashes]
    want = sorted({max(i for i in range(s, s + w) if hashes[i] == min(hashes[s:s + w])) for s in range(len(hashes) - w + 1)})
    marks = spark.createDataFrame([(text,)], "t string").select(winnowing.winnow(F.col("t"))).first()[0]
    assert [winnowing.LAST_POSITION - (m & winnowing.LAST_POSITION) for m in marks] == want
    sizes = odd.select("doc_id", F.size(winnowing.winnow(F.col("text"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in sizes if r.doc_id in (2, 3, 5, 6)} == {2: 0, 3: 0, 5: 0, 6: 1}


def test_shared_passage_shares_a_mark(spark):
    rnd = random.Random(7)
    shared = [f"s{i}" for i in range(winnowing.GRAM_WORDS + winnowing.WINDOW_GRAMS - 1)]
    texts = [(" ".join([*(f"{side}{rnd.random()}" for _ in range(40)), *shared, *(f"{side}{rnd.random()}" for _ in range(9))]),)
             for side in "ab"]
    a, b = (set(r[0]) for r in spark.createDataFrame(texts, "t string").select(
        winnowing.mark_hashes(winnowing.winnow(F.col("t")))).collect())
    assert a & b


def joins_sent_through_the_driver(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_links_are_found_without_sending_fingerprints_to_the_driver(spark):
    marks = spark.range(50).select(F.xxhash64("id").alias("mark"))
    assert joins_sent_through_the_driver(simhash.link_fingerprints(marks)) == 0


def test_dropping_near_copies_sends_no_list_of_them_to_the_driver(odd):
    grouped, kept = simhash.group_near_copies(odd), simhash.keep_one_of_each_group(odd)
    assert joins_sent_through_the_driver(kept) == joins_sent_through_the_driver(grouped)
