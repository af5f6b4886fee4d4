"""Encode texts with a word-level BPE vocabulary and decode them again.

A word is held as an array of part boundaries and an array of the ranks of
adjacent parts. The lowest rank is found by a scan, its boundary is deleted,
and the two neighbouring ranks are refreshed. Words are short, so the scan is
cheaper than any queue; a word longer than ``SCAN_LIMIT`` takes a heap with the
same order of merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import struct
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlens.llm.texts import Memo, familiar_class, is_familiar, map_texts
from orderlens.llm.token_counts import byte_letters

_NONE = 1 << 60
#: Letters of a word up to which its ranks are scanned in full after every merge.
SCAN_LIMIT = 200
_LETTER, _NUMBER, _SPACE = (familiar_class(p) for p in (r"\p{L}", r"\p{N}", r"\s"))
_WORD = re.compile(rf"[{_LETTER}]+|'(?:[stmd]|re|ve|ll)|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+")


class WordCodec:
    """Encoder and decoder of one word-level BPE file of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.ids = {t["content"]: t["id"] for t in spec["added_tokens"]} | spec["model"]["vocab"]
        self.tokens = {i: token for token, i in self.ids.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        letters = {*byte_letters().values()}
        #: Ranks of two single letters, by the string that they form.
        self.letter_ranks = {a + b: rank for (a, b), rank in self.ranks.items() if a in letters and b in letters}
        self.letters = {ord(chr(b)): letter for b, letter in byte_letters().items()}
        specials = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(specials)})") if specials else None
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.pre_tokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.encoded = Memo(self.encode_word)

    def merge(self, word: str) -> list[str]:
        """The tokens of one word, given in the letters that stand for its bytes."""
        if len(word) > SCAN_LIMIT:
            return self._merge_long(word)
        n, rank, letter_rank = len(word), self.ranks.get, self.letter_ranks.get
        bounds = [*range(n), n + len(self.word_end)]
        near = [letter_rank(word[i : i + 2], _NONE) for i in range(n - 2)]
        word += self.word_end
        if n > 1:
            near.append(rank((word[n - 2], word[n - 1 :]), _NONE))
        while near and (lowest := min(near)) < _NONE:
            i = near.index(lowest)
            del bounds[i + 1], near[i]
            start, end = bounds[i], bounds[i + 1]
            part = word[start:end]
            if i:
                near[i - 1] = rank((word[bounds[i - 1] : start], part), _NONE)
            if i < len(near):
                near[i] = rank((part, word[end : bounds[i + 2]]), _NONE)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, word: str) -> list[str]:
        """As :meth:`merge`, with the pairs in a heap: n log n for a word of any length."""
        parts: list[str | None] = [*word[:-1], word[-1] + self.word_end]
        after, before = [*range(1, len(parts)), None], [None, *range(len(parts) - 1)]
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j is None or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] is not None:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a is not None and b is not None and (parts[a], parts[b]) in self.ranks:
                    heapq.heappush(queue, (self.ranks[parts[a], parts[b]], a, (parts[a], parts[b])))
        return [part for part in parts if part is not None]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as little-endian unsigned 32-bit integers."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        tokens = self.merge(letters)
        return struct.pack(f"<{len(tokens)}I", *map(self.ids.__getitem__, tokens))

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens, in lower case."""
        if is_familiar(text):
            # Sigma has two lower-case forms in Python, one in the library.
            return _WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        clean = self.normalize(text)
        return [clean[a:b] for _, (a, b) in self.pre_tokenize(clean)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end tokens."""
        if not (self.special and self.special.search(text)):
            return np.frombuffer(b"".join(map(self.encoded.__getitem__, self.split(text))), "<u4")
        parts = self.special.split(text)
        runs = [[self.ids[p]] if i % 2 else self.encode(p) for i, p in enumerate(parts)]
        return np.concatenate(runs).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> WordCodec:
    return WordCodec(tokenizer_json)


def _broadcast_file(docs: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` for every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. A null or
    empty text has no ids and decodes to the empty string. The tokenizer file
    is read by the driver and broadcast; its vocabulary bounds its size.
    """
    rules = _broadcast_file(docs, tokenizer_path)

    def score(texts: Iterable[str]) -> dict[str, list]:
        codec = _codec(rules.value)
        encoded = [codec.encode(text) for text in texts]
        return {"ids": [ids.tobytes() for ids in encoded], "decoded": [codec.decode(ids) for ids in encoded]}

    return map_texts(docs, score, "ids binary, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, for every text.

    For comparing two runs or two tokenizers without keeping their output.
    Nulls, repeated rows and empty tables are treated as in :func:`encode_texts`.
    """
    rules = _broadcast_file(docs, tokenizer_path)

    def score(texts: Iterable[str]) -> dict[str, list]:
        codec = _codec(rules.value)
        rows = []
        for text in texts:
            ids = codec.encode(text)
            rows.append((len(ids), _sha256(ids.tobytes()), _sha256(codec.decode(ids).encode())))
        return dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), map(list, zip(*rows, strict=True)), strict=True))

    return map_texts(docs, score, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
