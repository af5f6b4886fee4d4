"""Quality rules for texts: fixed limits on repetition and length, then a trained classifier.

The classifier is a logistic regression over hashed words and character
n-grams, fitted on labelled rows and calibrated on labelled rows that the fit
didn't see. Its weights are broadcast, and texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import characters, hash_words, ngrams, word_hashes
from orderlens.llm.texts import map_texts
from orderlens.session import stage_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Hash buckets for words; as many again follow for character n-grams.
BUCKETS = 1 << 15
#: Sum of the shares of each kind; large enough for the penalty on weights not to flatten them.
SCALE = 50.0

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket, and the calibration of their sum to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, buckets: np.ndarray, shares: np.ndarray) -> float:
        """The calibrated probability that a text with these features is good."""
        margin = float(self.weights[buckets] @ shares)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def repeated_words(words: np.ndarray, width: int = 8) -> int:
    """Words inside runs of ``width`` words that occur more than once, each word counted once."""
    windows = ngrams(words, width)
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    repeated = order[np.append(same, False) | np.append(False, same)]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + width, -1)
    return int((np.cumsum(change) > 0).sum())


def text_statistics(text: str, words: np.ndarray) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a text and the hashes of its words."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_features(text: str, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's words and character trigrams, and the scaled share of each among its kind."""
    grams = ngrams(characters(text), 3)
    places = np.concatenate([words % np.uint64(BUCKETS), grams % np.uint64(BUCKETS) + np.uint64(BUCKETS)])
    shares = np.repeat([SCALE / max(1, len(words)), SCALE / max(1, len(grams))], [len(words), len(grams)])
    return places.astype(np.int64), shares


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> QualityModel | None:
    """Fit the classifier on ``labels(doc_id, quality)`` joined to ``docs(doc_id, text)``.

    At most ``max_rows`` labelled rows take part, chosen by a hash of
    ``doc_id``: enough for a linear model, and few enough to broadcast their
    ids, so the documents themselves aren't shuffled. A fifth of them is kept
    back for calibration. Rows with a null label, id or text don't take part.
    Returns None unless both labels occur.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("good"))
        .where("doc_id is not null and good in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(max_rows)
    )

    @F.udf(VectorUDT())
    def features(text):
        buckets, shares = text_features(text, hash_words(text.encode().split(), word_hashes()))
        used, place = np.unique(buckets, return_inverse=True)
        return Vectors.sparse(2 * BUCKETS, used, np.bincount(place, shares, len(used)))

    labelled = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .select("good", features("text").alias("features"), (F.crc32(F.col("doc_id").cast("string")) % 5).alias("part"))
    )
    # The fit passes over these few rows many times, so they go into a handful of files.
    rows = stage_table(labelled.repartition(4), "labelled-texts")
    fit, held = rows.where("part > 0"), rows.where("part = 0")
    seen = [{r["good"] for r in side.select("good").distinct().collect()} for side in (fit, held)]
    if len(seen[0]) < 2:
        return None
    settings = {"labelCol": "good", "standardization": False, "maxIter": 60}
    model = LogisticRegression(regParam=1e-5, **settings).fit(fit)
    slope, offset = 1.0, model.intercept
    if len(seen[1]) == 2:
        weights = model.coefficients
        margin = F.udf(lambda v: Vectors.dense([float(v.dot(weights))]), VectorUDT())
        scaled = held.select("good", margin("features").alias("features"))
        calibration = LogisticRegression(regParam=1e-3, **settings).fit(scaled)
        slope, offset = float(calibration.coefficients[0]), calibration.intercept
    return QualityModel(model.coefficients.toArray().astype(np.float32), slope, offset)


def judge_quality(
    docs: DataFrame,
    model: QualityModel | None,
    min_words: int = 20,
    max_repeated: float = 0.3,
    min_probability: float = 0.2,
    keep_text: bool = False,
) -> DataFrame:
    """Statistics, probability and verdict for every text of ``docs(doc_id, text)``.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``max_repeated`` of them inside repeated 8-word runs. ``kept``: not
    ``base_failed``, and ``p_good``, the calibrated probability, is at least
    ``min_probability``; the default is low because a good text lost costs more
    than a poor one kept. Without a model ``p_good`` is null and only the base
    rules decide. A null text counts as empty and fails. Repeated rows get the
    same verdict, an empty table an empty result. Texts are read whole, one at
    a time. Other columns are left out, but a struct as ``doc_id`` carries them;
    ``keep_text`` adds the text itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterable[str]) -> dict[str, list]:
        quality, memo, rows = shared.value, word_hashes(), []
        for text in texts:
            words = hash_words(text.encode().split(), memo)
            p_good = quality.probability(*text_features(text, words)) if quality else None
            rows.append((*text_statistics(text, words), p_good))
        return dict(zip((*STATISTICS, "p_good"), map(list, zip(*rows, strict=True)), strict=True))

    judged = map_texts(docs, score, ", ".join(f"{name} bigint" for name in STATISTICS) + ", p_good double", keep_text)
    percent = round(100 * max_repeated)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > percent * F.col("n_words"))
    good = F.coalesce(F.col("p_good") >= min_probability, F.lit(True))
    return judged.select(
        *(["doc_id", "text"] if keep_text else ["doc_id"]),
        *STATISTICS, failed.alias("base_failed"), (~failed & good).alias("kept"), "p_good",
    )
