"""Pack token ids into fixed-length training sequences and write them as matrices.

Documents become byte-level BPE ids. A document longer than a sequence is split
into pieces, none of which is lost. The pieces of one window are sorted by
length and each goes to the fullest sequence that still has room for it, found
in a segment tree over the free room. Windows are cut inside a task, so packing
needs no shuffle and a task holds one window at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from orderlens.llm.texts import Memo, each_string
from orderlens.llm.token_counts import cut_pieces

#: The split pattern of byte-level rank files; the encoder asks for it, but gets single pieces only.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED_SCHEMA = (
    "n_rows int, seq_len int, ids binary, cu_seqlens array<int>, position_ids binary, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)


class FreeRoom:
    """Open sequences by free room, with a segment tree that finds the tightest fit."""

    def __init__(self, seq_len: int):
        self.leaves = 1 << seq_len.bit_length()
        self.count = [0] * (2 * self.leaves)  # of open sequences below each node
        self.open: list[list[int]] = [[] for _ in range(seq_len + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        """Note that ``sequence`` has ``room`` free places."""
        if room:
            self.open[room].append(sequence)
            self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and that room."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: list[int], seq_len: int) -> list[list[int]]:
    """The pieces of each sequence, as positions in ``lengths``; no length may exceed ``seq_len``."""
    free, sequences = FreeRoom(seq_len), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        sequence, room = free.take(lengths[piece]) or (len(sequences), seq_len)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        free.add(sequence, room - lengths[piece])
    return sequences


@lru_cache(maxsize=2)
def _piece_ids(rank_file: bytes) -> Memo:
    """The ids of a piece of text as little-endian unsigned 32-bit integers, remembered by piece."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Memo(lambda piece: np.array(encoder.encode_ordinary(piece), "<u4").tobytes())


def _matrices(
    pieces: list[tuple[int | None, int, np.ndarray]], seq_len: int, matrix_rows: int, pad_id: int
) -> Iterator[dict]:
    """Pack one window of (document, start in it, ids) and stack its sequences into matrices."""
    sequences = best_fit_decreasing([len(ids) for _, _, ids in pieces], seq_len)
    for first in range(0, len(sequences), matrix_rows):
        rows = sequences[first : first + matrix_rows]
        matrix = np.full((len(rows), seq_len), pad_id, "<u4")
        positions = np.zeros((len(rows), seq_len), "<u4")
        lengths, doc_ids, starts = [], [], []
        for row, members in enumerate(rows):
            at = 0
            for doc_id, start, ids in (pieces[i] for i in members):
                matrix[row, at : at + len(ids)] = ids
                positions[row, at : at + len(ids)] = np.arange(len(ids))
                lengths.append(len(ids))
                doc_ids.append(doc_id)
                starts.append(start)
                at += len(ids)
            if at < seq_len:  # padding is a segment of its own, without a document
                positions[row, at:] = np.arange(seq_len - at)
                lengths.append(seq_len - at)
                doc_ids.append(None)
                starts.append(None)
        yield {
            "n_rows": len(rows),
            "seq_len": seq_len,
            "ids": matrix.tobytes(),
            "cu_seqlens": [0, *accumulate(lengths)],
            "position_ids": positions.tobytes(),
            "doc_ids": doc_ids,
            "doc_starts": starts,
        }


def pack_documents(
    docs: DataFrame,
    rank_path: str,
    seq_len: int = 2048,
    end_id: int = 50256,
    matrix_rows: int = 32,
    window_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack the tokens of ``docs(doc_id, text)`` into matrices of ``matrix_rows`` sequences.

    Each result row is one matrix:

    * ``ids``: ``n_rows`` x ``seq_len`` little-endian unsigned 32-bit ids;
    * ``cu_seqlens``: where each segment ends in the flattened matrix, from 0;
    * ``position_ids``: same shape as ``ids``; starts again at 0 in every segment;
    * ``doc_ids``, ``doc_starts``: per segment its document and the number of
      that document's tokens before it; null for padding.

    Every text ends with ``end_id``, which also fills the padding. A text of
    more than ``seq_len`` tokens is split and keeps all of them. Null and
    empty texts are a single ``end_id``. A row without ``doc_id`` is packed
    too, and its segments tell themselves from padding by a ``doc_starts``
    that isn't null. Repeated rows are packed as often as they occur, an empty
    table gives no matrix, and other columns are left out.

    ``rank_path`` is a tiktoken rank file; the driver reads and broadcasts it.
    A task holds at most ``window_tokens`` tokens and one document at a time.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _piece_ids(ranks.value).__getitem__
        schema = pa.schema(
            [("n_rows", pa.int32()), ("seq_len", pa.int32()), ("ids", pa.binary())]
            + [("cu_seqlens", pa.list_(pa.int32())), ("position_ids", pa.binary())]
            + [("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))]
        )
        window: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            for matrix in _matrices(window, seq_len, matrix_rows, end_id):
                yield pa.RecordBatch.from_pylist([matrix], schema=schema)

        for batch in source:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), each_string(batch.column("text"))):
                ids = np.frombuffer(b"".join(map(encode, cut_pieces(text or ""))) + end, "<u4")
                for start in range(0, len(ids), seq_len):
                    window.append((doc_id, start, ids[start : start + seq_len]))
                held += len(ids)
                if held >= window_tokens:
                    yield from packed()
                    window, held = [], 0
        if window:
            yield from packed()

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)


def write_matrices(packed: DataFrame, path: str) -> None:
    """Write packed matrices as Parquet, one row per matrix, to a new folder that every reader can reach."""
    packed.write.parquet(path)
