"""Language identification: naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text inside the tasks and adds
the counts up in Spark. The matrix of log probabilities, languages by hash
buckets, is broadcast, and each text is scored from its own n-grams alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.features import characters, ngrams
from orderlens.llm.texts import each_string, map_texts, slices

UNDETERMINED = "und"
_has_letter = regex.compile(r"\p{L}").search


def bucket_counts(text: str, bits: int, longest: int = 3, step: int = 1 << 20) -> np.ndarray:
    """How many runs of 1 to ``longest`` characters, in lower case, fall into each hash bucket.

    A very long text is taken ``step`` characters at a time, so memory stays bounded.
    """
    text, counts = text.lower(), np.zeros(1 << bits, np.int64)
    for start in range(0, len(text), step):
        points = characters(text[start : start + step + longest - 1])
        for n in range(1, longest + 1):
            places = ngrams(points[: step + n - 1], n) >> np.uint64(64 - bits)
            counts += np.bincount(places.astype(np.int64), minlength=len(counts))
    return counts


def train_language_model(labelled: DataFrame, bits: int = 14) -> pd.DataFrame:
    """Log probabilities of the ``2 ** bits`` buckets for each value of ``lang``.

    ``labelled`` has ``text`` and ``lang``; all its rows count, except those
    with a null in either. The result, sorted by language, has columns
    ``lang`` and ``weights`` (an array). Its size depends on the number of
    languages and ``bits``, never on the number of texts.
    """
    size = 1 << bits

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in source:
            for lang, text in zip(batch.column("lang").to_pylist(), each_string(batch.column("text"))):
                if lang not in totals:
                    totals[lang] = np.zeros(size, np.int64)
                totals[lang] += bucket_counts(text, bits)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": counts[used]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket bigint, n bigint")
    totals = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    model = []
    for lang, own in sorted(totals.groupby("lang")):
        smoothed = np.ones(size)
        smoothed[own["bucket"]] += own["n"]
        model.append((lang, np.log(smoothed / smoothed.sum())))
    return pd.DataFrame(model, columns=["lang", "weights"])


def identify_language(docs: DataFrame, model: pd.DataFrame, bits: int = 14) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every text of ``docs(doc_id, text)``.

    ``score`` is the probability of the predicted language, given that it is
    one of the model's. Ties go to the first language in alphabetical order.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Texts are read whole, long ones in parts.
    Repeated rows get the same answer, an empty table an empty result; other columns
    are left out.
    """
    languages = model["lang"].tolist()
    matrix = np.stack(model["weights"].tolist(), axis=1).astype(np.float32) if languages else np.empty((0, 0))
    weights = docs.sparkSession.sparkContext.broadcast(matrix)

    def score(texts: Iterable[str]) -> dict[str, list]:
        found: list[tuple[str, float]] = []
        for some in slices(texts):
            known = [i for i, text in enumerate(some) if languages and _has_letter(text)]
            answers = [(UNDETERMINED, 0.0)] * len(some)
            for i, answer in zip(known, best([some[i] for i in known]) if known else [], strict=True):
                answers[i] = answer
            found += answers
        return {"lang_pred": [lang for lang, _ in found], "score": [p for _, p in found]}

    def best(texts: list[str]) -> list[tuple[str, float]]:
        """Multiply the sparse counts of all ``texts`` with the matrix at once."""
        buckets, counts = [], []
        for text in texts:
            own = bucket_counts(text, bits)
            buckets.append(np.flatnonzero(own))
            counts.append(own[buckets[-1]])
        starts = np.cumsum([0, *map(len, buckets[:-1])])
        terms = weights.value[np.concatenate(buckets)] * np.concatenate(counts)[:, None]
        totals = np.add.reduceat(terms, starts, axis=0)
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        chances = odds.max(axis=1) / odds.sum(axis=1)
        return [(languages[i], p) for i, p in zip(totals.argmax(axis=1).tolist(), chances.tolist(), strict=True)]

    return map_texts(docs, score, "lang_pred string, score double")
