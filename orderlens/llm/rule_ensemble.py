"""Quality scores from a sparse ensemble of rules over text statistics.

Every path from the root of a shallow decision tree is a rule: a conjunction of
limits on statistics such as the share of capitals. A forest fitted on labelled texts
supplies many such rules, a logistic regression with a lasso penalty gives most of
them the weight 0, and what is left is compiled into one Spark column expression.
So the model can be read, and scoring runs as generated code on a narrow table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import hash_words, ngrams, word_hashes
from orderlens.llm.texts import map_texts
from orderlens.session import stage_table

#: What the rules may look at. Shares lie between 0 and 1, and are 0 for a text without words.
STATISTICS = (
    "log_words", "word_bytes", "capitals", "digits", "symbols", "stops", "marked_words",
    "distinct_words", "top_word", "repeated_runs", "repeated_lines",
)
_GROUPS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>{}[]=_~^@\\/+", "stops": b".,;:!?"}
_BLANKS = b" \t\n\v\f\r"
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", re.MULTILINE)


def text_statistics(text: str, hashes: dict) -> list[float]:
    """The values of ``STATISTICS`` for a text."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    used = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_bytes = len(raw) - int(used[list(_BLANKS)].sum())
    shares = {name: int(used[list(group)].sum()) / n_bytes for name, group in _GROUPS.items()}
    hashed = hash_words(words, hashes)
    _, counts = np.unique(hashed, return_counts=True)
    runs = ngrams(hashed, min(5, len(words)))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    # A plain word ends with a letter, a digit or anything beyond ASCII, and maybe stops behind it.
    plain = sum(1 for word in words if (last := word.rstrip(_GROUPS["stops"])[-1:]).isalnum() or last > b"\x7f")
    return [
        math.log(len(words)),
        n_bytes / len(words),
        *shares.values(),
        1 - plain / len(words),
        len(counts) / len(words),
        int(counts.max()) / len(words),
        1 - len(np.unique(runs)) / len(runs),
        1 - len(set(lines)) / len(lines),
    ]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` for every text of ``docs(doc_id, text)``; null counts as empty."""

    def measure(texts: Iterable[str]) -> dict[str, list]:
        hashes = word_hashes()
        rows = [text_statistics(text, hashes) for text in texts]
        return dict(zip(STATISTICS, map(list, zip(*rows, strict=True)), strict=True))

    return map_texts(docs, measure, ", ".join(f"{name} double" for name in STATISTICS))


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of limits: ``(statistic, is_above, limit)``."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        """1 where all limits hold, else 0."""
        held = (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in self.limits)
        return reduce(lambda a, b: a & b, held).cast("double")

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {limit:.4g}" for name, above, limit in self.limits)


def tree_rules(description: str) -> set[Rule]:
    """The path to every node below the root, from a tree's description in words.

    Of several limits on one side of a statistic only the tightest is kept.
    """
    rules, path = set(), []
    margins = sorted({len(found[1]) for found in _CONDITION.finditer(description)})
    for found in _CONDITION.finditer(description):
        margin, feature, side, limit = found.groups()
        path = [*path[: margins.index(len(margin))], (STATISTICS[int(feature)], side == ">", float(limit))]
        tightest: dict[tuple[str, bool], float] = {}
        for name, above, value in path:
            known = tightest.get((name, above), value)
            tightest[name, above] = max(known, value) if above else min(known, value)
        rules.add(Rule(tuple(sorted((*side, value) for side, value in tightest.items()))))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; their sum and ``offset`` are the log odds of a good text."""

    rules: tuple[tuple[Rule, float], ...]
    offset: float

    def probability(self) -> Column:
        """The probability that a row of ``STATISTICS`` belongs to a good text."""
        odds = reduce(lambda total, rule: total + rule[0].column() * rule[1], self.rules, F.lit(self.offset))
        return 1 / (1 + F.exp(-odds))


def fit_rules(
    measured: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002
) -> RuleEnsemble:
    """Fit the ensemble on ``labels(doc_id, quality)`` joined to ``measured(doc_id, ...)``.

    At most ``max_rows`` labels take part, chosen by a hash of ``doc_id``: enough
    for a few hundred candidate rules, and few enough to broadcast. Labels other
    than 0 and 1 and missing ids don't take part. If only one label is left, or
    none, no rule is learned and every text gets the smoothed share of good labels.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("good"))
        .where("doc_id is not null and good in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(max_rows)
    )
    # Few rows: a handful of files serves all passes of both fits.
    joined = measured.join(F.broadcast(chosen), "doc_id").select("good", *STATISTICS)
    rows = stage_table(joined.repartition(4), "labelled-statistics")
    found = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    poor, good = found.get(0.0, 0), found.get(1.0, 0)
    if not poor or not good:
        return RuleEnsemble((), math.log((good + 1) / (poor + 1)))

    features = rows.select("good", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(labelCol="good", numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=7).fit(features)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble((), math.log(good / poor))
    held = rows.select("good", array_to_vector(F.array(*(rule.column() for rule in rules))).alias("features"))
    lasso = LogisticRegression(labelCol="good", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100)
    model = lasso.fit(stage_table(held, "labelled-rules"))
    weighted = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(tuple((rule, weight) for rule, weight in weighted if weight), model.intercept)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every text of ``docs(doc_id, text)``.

    ``score`` is the probability that the text is good, as ``labels(doc_id,
    quality)`` say of theirs; ``predicted`` is 1 from one half on, else 0. Only a
    text's own statistics decide, so equal texts and repeated rows score alike. A
    null text counts as empty and is scored like any other. Texts are read whole,
    one at a time. An empty table gives an empty result; other columns are left out.
    """
    measured = stage_table(measure_texts(docs), "text-statistics")
    scored = measured.select("doc_id", fit_rules(measured, labels).probability().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
