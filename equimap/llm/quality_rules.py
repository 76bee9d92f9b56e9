"""Quality rules as a short-circuit cascade.

Every rule looks at one text and may reject it. The rules are first priced on
a sample: how long does each take, and how many texts does it reject? They
then run in the order of rejections per second, and a text leaves the cascade
at its first rejection, so costly rules see few texts. The order never
changes which texts are kept, since a kept text has passed every rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WHITE_SPACE, documents

WINDOW = 5
SYMBOLS = "#*$%&|<>"


class TextFacts:
    """What the rules ask about a text; each fact is computed when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()  # bytes split at the six ASCII white-space characters alone

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), np.int64, len(self.words))

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that are equal to an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of five words that occurs twice or more in the text."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        mixed = np.zeros(n, np.int64)
        for k in range(WINDOW):
            mixed = mixed * np.int64(6364136223846793005) + self.word_hashes[k:k + n]
        _, group, size = np.unique(mixed, return_inverse=True, return_counts=True)
        starts: dict[tuple, list[int]] = {}
        for i in np.flatnonzero(size[group] > 1).tolist():  # equal hashes: compare the words themselves
            starts.setdefault(tuple(self.words[i:i + WINDOW]), []).append(i)
        covered = np.zeros(self.n_words, bool)
        for places in starts.values():
            if len(places) > 1:
                for k in range(WINDOW):
                    covered[np.array(places) + k] = True
        return int(covered.sum())

    @cached_property
    def n_shouted(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_stuttered(self) -> int:
        """Words equal to the word before them."""
        return int((self.word_hashes[1:] == self.word_hashes[:-1]).sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


RULES = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("shouting", lambda t: 10 * t.n_shouted > 3 * t.n_words),
    Rule("stutter", lambda t: 10 * t.n_stuttered > 3 * t.n_words),
)


def price_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, *, sample_rows: int = 2000,
                seed: int = 7) -> DataFrame:
    """Per rule, seconds and rejections over a random sample of about ``sample_rows`` texts.

    Each rule is timed with fresh facts, so its price includes what it has to compute.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += rule.rejects(TextFacts(text))
                    seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "seconds": seconds, "rejected": rejected})

    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.where(F.col("text").isNotNull()).select("text").sample(share, seed)
    return (sample.mapInArrow(measure, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")))


def order_rules(prices: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second, highest first; unpriced rules come last."""
    worth = {p["rule"]: p["rejected"] / max(p["seconds"], 1e-9) for p in prices.collect()}
    return sorted(rules, key=lambda r: -worth.get(r.name, -1.0))


def judged_rows(docs: DataFrame, rules: Sequence[Rule], facts: Sequence[str] = ()) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, and its ``verdict``: ``rejected_by`` and the ``facts``."""
    ordered = order_rules(price_rules(docs, rules), rules)
    kind = pa.struct([("rejected_by", pa.string()), *[(f, pa.int64()) for f in facts]])

    @F.arrow_udf(", ".join(["rejected_by string", *[f"{f} long" for f in facts]]))
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            known = TextFacts(text or "")
            row = {"rejected_by": next((r.name for r in ordered if r.rejects(known)), None)}
            row.update((f, getattr(known, f)) for f in facts)
            rows.append(row)
        return pa.array(rows, kind)

    return docs.select(F.struct("*").alias("row")).withColumn("verdict", judge("row.text"))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, *, facts: Sequence[str] = ()) -> DataFrame:
    """Add ``rejected_by``, the rule that rejected the row's text, null for kept rows.

    ``facts`` names facts of ``TextFacts`` to return as long columns as well;
    these are computed for every text. A null text counts as empty. Columns
    of the input that have an added column's name are replaced.
    """
    added = ["rejected_by", *facts]
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return judged_rows(docs, rules, facts).select(*others, *[F.col("verdict")[a].alias(a) for a in added])


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with the columns of ``docs`` as they are."""
    return judged_rows(docs, rules).where("verdict.rejected_by IS NULL").select("row.*")


def document_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its word statistics and whether the quality rules keep it."""
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_quality(documents(spark, data_dir).select("doc_id", "text"), facts=facts)
    return judged.select(
        "doc_id", *facts,
        F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by")
