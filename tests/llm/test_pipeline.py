"""The whole corpus pipeline, and each stage on tables with columns named like its own."""

import random

import corpus_pipeline
from equimap.llm import line_dedup, quality_rules, simhash
from pyspark.sql import functions as F

NAMES = ["rejected_by", "_judged", "verdict", "row", "removed_lines", "_key", "_doc", "_spans", "spans", "lines", "mark", "text_key",
         "component_id", "sequence_id", "ids", "piece", "n"]


def corpus(spark):
    """Made up for the test: unique texts, a copy, a near copy, a shared passage, junk, nulls and repeated rows."""
    rnd = random.Random(8)

    def text(n):
        return " ".join(f"w{rnd.randint(0, 9999)}" for _ in range(n))

    own, passage = [text(200) for _ in range(4)], text(60)
    rows = [(1, own[0]), (2, own[1] + "\n" + passage), (3, own[2] + "\n" + passage), (4, own[0]), (5, own[0] + " more"),
            (6, "too short"), (7, None), (8, ""), (None, own[3]), (6, "too short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(f"own {name}") for name in NAMES}), own, passage


def test_pipeline_packs_each_text_once(spark):
    docs, own, passage = corpus(spark)
    pieces = corpus_pipeline.run_stages(spark, docs, "")
    sizes = {p.doc_id: p.doc_tokens for p in pieces.collect()}
    # The copy loses all its lines to the first document; the near copy goes.
    assert set(sizes) == {None, 1, 2, 3, 4} and sizes.pop(4) == 1 and min(sizes.values()) > 200
    third, second = (pieces.where(f"doc_id = {k}").first().length for k in (3, 2))
    assert third < second  # the passage stays in its first document alone
    assert corpus_pipeline.run_stages(spark, docs.limit(0), "").count() == 0


def test_stages_keep_foreign_columns(spark):
    docs, _, _ = corpus(spark)
    for stage in (quality_rules.keep_good_documents, line_dedup.keep_first_runs, simhash.keep_one_of_each_group):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(*NAMES).collect()} == {tuple(f"own {name}" for name in NAMES)}
