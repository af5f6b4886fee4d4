"""Compress vectors to short codes by product quantisation.

A vector of integers is cut into equal parts, and each part is replaced by the
number of the nearest entry in the codebook of its position. Codebooks are fitted
by alternating assignment and averaging; the averages are added up inside the
tasks, so a round sends a few sums per task, whatever the number of vectors.

The nearest entry comes from an equal-average search. By Cauchy and Schwarz, the
squared distance of two parts is at least the squared difference of their component
sums over the dimension. Entries are therefore sorted by sum, and the search walks
outward from a part's own sum until that bound exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries``, ties to the lower index, and its squared distance."""
    width = parts.shape[1]
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    # A missing neighbour is farther away than any entry can be.
    nowhere = np.int64(1) << 40
    ranked = np.concatenate([[-nowhere], sums[order], [nowhere]])
    order = np.concatenate([[0], order, [0]])

    found = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    rows, own = np.arange(len(parts)), parts.sum(axis=1)
    above = np.searchsorted(ranked, own)
    below = above - 1
    while len(rows):
        up, down = ranked[above] - own, own - ranked[below]
        upward = up <= down
        gap = np.where(upward, up, down)
        # No sums of two parts are farther apart than 2 ** 31, so that the square fits.
        near = gap <= np.int64(1) << 31
        near[near] = gap[near] ** 2 <= best[rows[near]] * width
        rows, own, above, below, upward = (kept[near] for kept in (rows, own, above, below, upward))
        entry = order[np.where(upward, above, below)]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
        found[rows[better]], best[rows[better]] = entry[better], distance[better]
        above, below = above + upward, below - ~upward
    return found, best


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number, position]``, and the factor that turned components into integers."""

    entries: np.ndarray
    scale: int

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Vectors of one length as integers, by vector, part and position.

        Magnitudes at which squared distances would no longer fit into 64 bits
        count as the largest that fits.
        """
        n_parts, _, width = self.entries.shape
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        most = (1 << 30) // (n_parts * width)
        return np.clip(np.floor(values * self.scale), -most, most).astype(np.int64).reshape(-1, n_parts, width)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and squared distances of the nearest entries, by vector and part."""
        found = [nearest_entries(vectors[:, part], own) for part, own in enumerate(self.entries)]
        return np.stack([number for number, _ in found], axis=1), np.stack([far for _, far in found], axis=1)


def usable(vectors: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    broken = F.exists(vectors, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vectors).isNotNull() & ~broken


def fit_codebooks(
    table: DataFrame, vectors: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codebooks | None:
    """Codebooks of ``entries`` entries for each of ``parts`` equal parts of the vectors.

    ``table`` has ``vec_id`` and a column of ``vectors``. A component x counts as
    floor(scale * x). The vectors with the smallest ids are the first entries.
    In every round an entry becomes the floored average of the parts nearest to
    it; an entry that no part is nearest to stays. All vectors take part, but for
    those that are null, hold a null or non-finite component, or differ in length
    from the vector with the smallest id. Fewer vectors than ``entries`` give
    smaller codebooks, and none at all give None.
    """
    known = table.where(usable(vectors)).select("vec_id", vectors)
    first = known.orderBy(F.col("vec_id").asc_nulls_last(), vectors).limit(entries).collect()
    length = len(first[0][vectors]) if first else 0
    if not length:
        return None
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = pa.array([row[vectors] for row in first if len(row[vectors]) == length], pa.list_(pa.float64()))
    books = Codebooks(np.empty((parts, 0, length // parts), np.int64), scale)
    books = Codebooks(books.integers(start).transpose(1, 0, 2), scale)

    same_length = known.where(F.size(vectors) == length).select(vectors)
    for _ in range(rounds):
        totals = same_length.mapInArrow(_adder(books), "cell int, total bigint").groupBy("cell").agg(F.sum("total"))
        sums = np.zeros(books.entries.size + books.entries[..., 0].size, np.int64)
        for cell, total in totals.collect():
            sums[cell] = total
        sums = sums.reshape(parts, -1, length // parts + 1)
        averages = sums[..., :-1] // np.maximum(sums[..., -1:], 1)
        books = Codebooks(np.where(sums[..., -1:] > 0, averages, books.entries), scale)
    return books


def _adder(books: Codebooks):
    """Adds up the parts nearest to each entry, with their number as a last component; one result per task."""

    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = books.entries.shape
        totals = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in source:
            vectors = books.integers(batch.column(0))
            numbers, _ = books.assign(vectors)
            cells = (numbers + np.arange(n_parts) * n_entries).ravel()
            for place, own in enumerate(vectors.reshape(-1, width).T):
                # Whole numbers stay exact in a batch's sums, which are far below 2 ** 53.
                totals[:, place] += np.bincount(cells, own, len(totals)).astype(np.int64)
            totals[:, width] += np.bincount(cells, minlength=len(totals))
        totals = totals.ravel()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "total": totals[used]})

    return add


def encode_vectors(
    table: DataFrame, books: Codebooks | None, vectors: str = "embedding", carried: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """The ``carried`` columns, ``code`` and ``error`` of every vector that the codebooks can encode.

    ``code`` is binary, one byte per part: the number of its nearest entry.
    ``error`` is the squared distance between the vector, as integers, and what
    the code stands for. Vectors that :func:`fit_codebooks` leaves out get no
    row; repeated rows stay. Without codebooks the result is empty.
    """
    kept = [table[name] for name in carried]
    schema = "".join(f"{name} {table.schema[name].dataType.simpleString()}, " for name in carried)
    if books is None:
        return table.where("false").select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            numbers, far = books.assign(books.integers(batch.column(batch.num_columns - 1)))
            codes = pa.array([row.tobytes() for row in numbers.astype(np.uint8)], pa.binary())
            own = dict(zip(carried, batch.columns))
            yield pa.RecordBatch.from_pydict(own | {"code": codes, "error": far.sum(axis=1)})

    length = books.entries.shape[0] * books.entries.shape[2]
    rows = table.where(usable(vectors) & (F.size(vectors) == length)).select(*kept, vectors)
    return rows.mapInArrow(encode, schema + "code binary, error bigint")


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """``codes`` with ``vector``, the components that ``code`` stands for, from built-in functions alone."""
    parts = [
        F.element_at(
            F.array(*(F.array(*(F.lit(int(x) / books.scale) for x in entry)) for entry in own)),
            F.conv(F.hex(F.expr(f"substring(code, {place}, 1)")), 16, 10).cast("int") + 1,
        )
        for place, own in enumerate(books.entries, start=1)
    ]
    return codes.withColumn("vector", reduce(lambda a, b: F.concat(a, b), parts))
