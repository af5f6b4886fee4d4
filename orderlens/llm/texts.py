"""Text helpers that several operators share: splitting, memoised words, Arrow plumbing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: One word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Code points on which the tokenizer library and Python agree in every
#: character class: Latin, Greek, Cyrillic and general punctuation.
FAMILIAR = [*range(0x0558), *range(0x2010, 0x2060)]
_UNFAMILIAR = re.compile("[^\x00-՗‐- ]")


def familiar_class(property_pattern: str) -> str:
    """The familiar characters that match a one-character pattern, as the inside of a ``re`` class.

    The standard library's ``re`` is about three times as fast as a module
    with Unicode properties, but lacks ``\\p{L}`` and ``\\p{N}``.
    """
    match = regex.compile(property_pattern).match
    runs: list[list[int]] = []
    for point in FAMILIAR:
        if match(chr(point)):
            if runs and runs[-1][1] == point - 1:
                runs[-1][1] = point
            else:
                runs.append([point, point])
    return "".join(f"\\u{first:04x}-\\u{last:04x}" for first, last in runs)


def is_familiar(text: str) -> bool:
    """Whether every character lies in the ranges of ``FAMILIAR``."""
    return text.isascii() or _UNFAMILIAR.search(text) is None


class Memo(dict):
    """Results by word, emptied when they reach ``limit`` so that a worker's memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = self.compute(word)
        return value


def text_or_empty(column: str = "text") -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(texts: Iterable[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters, so that their words fit in memory together."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


#: Texts whose results a worker holds together. Spark's own batches may have five times as many.
TEXTS_AT_ONCE = 2_000


def map_texts(
    docs: DataFrame, score: Callable[[Iterable[str]], dict[str, list]], schema: str, keep_text: bool = False
) -> DataFrame:
    """Apply ``score`` to the texts of ``(doc_id, text)`` rows, ``TEXTS_AT_ONCE`` at a time.

    ``schema`` names the columns that ``score`` returns; the result has
    ``doc_id`` before them. Nothing is shuffled, and a lost task is simply
    run again. ``doc_id`` may have any type; as a struct it carries further columns.
    With ``keep_text`` the text follows ``doc_id``; in that struct it would be sent
    to Python a second time.
    """
    kept = ["doc_id", "text"] if keep_text else ["doc_id"]
    returned = StructType([*(docs.schema[name] for name in kept), *StructType.fromDDL(schema)])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in source:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                columns = score(text or "" for text in each_string(batch.column("text")))
                yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in kept} | columns)

    return docs.select("doc_id", "text").mapInArrow(batches, returned)


def each_string(column: pa.Array) -> Iterator[str | None]:
    """The strings of an Arrow column, a few hundred decoded at a time."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).to_pylist()
