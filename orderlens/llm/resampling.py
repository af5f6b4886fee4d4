"""Choose documents that resemble a target collection, by importance resampling.

Words and runs of words are hashed into buckets. A bucket's gain says how much more
frequent it is in the target than in the documents. A document's weight is the
average gain of its features, and random noise is added to the weight, so the
documents with the highest sums are a sample drawn in proportion to the weights.

Texts are taken apart many at a time: joined by line breaks, searched once for
words, and told apart again by the position of every word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import Memo, each_string, map_texts, slices
from orderlens.operators.keys import dense_number
from orderlens.session import stage_table

#: A run of ASCII letters or digits and anything beyond ASCII, in UTF-8 and lower case.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Features:
    """Buckets of all runs of 1 to ``longest`` words."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, texts: list[str], checksums: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and bucket of every feature of ``texts``, and the number of words of each text."""
        parts = [text.encode() for text in texts]
        ends = np.cumsum([len(part) + 1 for part in parts])
        found = np.fromiter(self._runs(b"\n".join(parts).lower(), checksums), np.int64).reshape(-1, self.longest + 1)
        text = np.searchsorted(ends, found[:, 0], side="right")
        owners, places = [], []
        for n in range(self.longest):
            # A run of words that began in an earlier text is no feature.
            inside = text[n:] == text[: len(text) - n]
            owners.append(text[n:][inside])
            places.append(found[n:, n + 1][inside] % self.buckets)
        return np.concatenate(owners), np.concatenate(places), np.bincount(text, minlength=len(texts))

    def _runs(self, joined: bytes, checksums: Memo) -> Iterator[int]:
        """For every word its position and the checksums of the runs of 1, 2, ... words that end with it."""
        if self.longest == 1:
            for word in _WORD.finditer(joined):
                yield word.start()
                yield checksums[word[0]]
            return
        runs = [0] * self.longest
        for word in _WORD.finditer(joined):
            runs = [checksums[word[0]], *(crc32(b" " + word[0], before) for before in runs[:-1])]
            yield word.start()
            yield from runs


def count_features(docs: DataFrame, features: Features) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, checksums = np.zeros(features.buckets, np.int64), Memo(crc32)
        for batch in source:
            for texts in slices(each_string(batch.column("text"))):
                _, places, _ = features.of(texts, checksums)
                totals += np.bincount(places, minlength=features.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    counted = docs.select("text").where("text is not null").mapInArrow(count, "bucket bigint, n bigint")
    totals = np.zeros(features.buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target to that in the documents, floored."""
    size = len(documents)
    all_documents, all_target = int(documents.sum()) + size, int(target.sum()) + size
    ratios = (
        (t + 1) * all_documents / ((s + 1) * all_target) for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, features: Features = Features(), seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents in favour of those that resemble ``target(text)``.

    ``docs`` has ``doc_id`` and ``text``. Returns for every row ``doc_id``,
    ``n_features``, ``weight`` (average gain, floored; 0 without features),
    ``score`` (weight plus Gumbel noise from ``seed`` and ``doc_id``) and
    ``rank``. Of the documents with at least ``min_words`` words, the share with
    the highest scores is drawn and ranked from 1, ties by the smaller id;
    ``rank`` is null for all others. The same input and seed draw the same rows.

    A null text counts as empty. Repeated rows count and are ranked each for
    itself; a missing id comes after all others. An empty table gives an empty
    result, an empty target one that avoids what is frequent. Texts are read
    whole, some at a time, and a very long one by itself. Other columns are
    left out.
    """
    gains = bucket_gains(count_features(docs, features), count_features(target, features))

    def weigh(texts: Iterable[str]) -> dict[str, list]:
        checksums, rows = Memo(crc32), []
        for some in slices(texts):
            owners, places, n_words = features.of(some, checksums)
            n_features = np.bincount(owners, minlength=len(some))
            # Whole numbers stay exact in the sums, which are far below 2 ** 53.
            total = np.bincount(owners, gains[places], len(some)).astype(np.int64)
            rows.append(np.stack([n_words, n_features, total // np.maximum(n_features, 1)]))
        return dict(zip(("n_words", "n_features", "weight"), np.concatenate(rows, axis=1)))

    weighed = map_texts(docs, weigh, "n_words bigint, n_features bigint, weight bigint")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = stage_table(
        weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") < min_words).alias("short")),
        "resampling-scores",
    )
    drawn = percent * scored.where("not short").count() // 100
    placed = dense_number(scored, ["short", F.desc("score"), F.col("doc_id").asc_nulls_last()], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
