"""Count the tokens of whole texts by merging many words at once in numpy.

A batch of words lies in one flat array of symbols. In every step each word
applies its own lowest-ranked pair, all words at the same time, and words that
have no pair left drop out. What survives is the number of tokens; no token id
list is ever built.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from orderlens.llm.texts import familiar_class, is_familiar, map_texts, slices

_NONE = np.iinfo(np.int32).max
_LETTER, _NUMBER, _SPACE = (familiar_class(p) for p in (r"\p{L}", r"\p{N}", r"\s"))

#: How byte-level vocabularies cut a text before merging, for familiar characters.
_PIECE = re.compile(
    rf" ?[{_LETTER}]+| ?[{_NUMBER}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(others)) for b in range(256)}


def cut_pieces(text: str, library_splitter: ByteLevel = ByteLevel(add_prefix_space=False)) -> list[str]:
    """The pieces of ``text`` within which byte-level merges happen.

    Characters outside the familiar ranges can change class between Unicode
    versions, so texts that hold any are cut by the tokenizer library itself.
    """
    if is_familiar(text):
        return _PIECE.findall(text)
    bounds = [span for _, span in library_splitter.pre_tokenize_str(text)]
    return [text[a:b] for a, b in bounds]


class PairMerger:
    """The merge rules of a byte-level BPE file, as arrays for numpy."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.symbol_of_byte = np.array([vocabulary[c] for c in byte_letters().values()], np.int64)
        specials = [token["content"] for token in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, specials))) if specials else None
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``_NONE`` where no rule joins them."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NONE)

    def count_symbols(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty word, all words merged in step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, word = lengths.copy(), np.arange(len(words))
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), _NONE)
        ranks[is_last] = _NONE
        while len(word):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            merging = lowest < _NONE
            if not merging.all():
                counts[word[~merging]] = lengths[~merging]
                stay = np.repeat(merging, lengths)
                symbols, is_last, ranks = symbols[stay], is_last[stay], ranks[stay]
                word, lengths, lowest = word[merging], lengths[merging], lowest[merging]
                if not len(word):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            follows = np.append(False, np.diff(hits) == 1)
            if follows.any():  # a pair of equal symbols overlaps itself: take every second place of a run
                place = np.arange(len(hits))
                hits = hits[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            is_last[hits] = is_last[hits + 1]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            ends = np.cumsum(lengths)
            lengths = lengths - np.diff(np.searchsorted(hits, ends), prepend=0)
            symbols, is_last, ranks = symbols[stay], is_last[stay], ranks[stay]
            changed = hits - np.arange(len(hits))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            inner = changed[~is_last[changed]]
            ranks[changed] = _NONE
            ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        return counts

    def count_tokens(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string inside a text counts as that one token."""
        pieces: list[list[str]] = []
        special = [0] * len(texts)
        for i, text in enumerate(texts):
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                special[i] = len(parts) - 1
                pieces.append([piece for part in parts for piece in cut_pieces(part)])
            else:
                pieces.append(cut_pieces(text))
        if len(self.known) > 400_000:
            self.known.clear()
        new = list(set().union(*pieces) - self.known.keys())
        for some in _runs(new, 1 << 20):
            self.known.update(zip(some, self.count_symbols([p.encode() for p in some]).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, own)) for n, own in zip(special, pieces, strict=True)]


def _runs(words: list[str], chars: int) -> Iterable[list[str]]:
    """``words`` in runs of about ``chars`` characters."""
    size = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    cuts = np.flatnonzero(np.diff(size // chars)) + 1
    return (words[a:b] for a, b in pairwise([0, *cuts.tolist(), len(words)]) if b > a)


@lru_cache(maxsize=2)
def _merger(tokenizer_json: str) -> PairMerger:
    return PairMerger(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text of ``docs(doc_id, text)``, and whether it has over ``limit`` tokens.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library. The
    driver reads it and broadcasts its text, whose size the vocabulary bounds.
    No begin, end or other special token is added; a special token's string
    inside a text is one token.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted
    one by one, an empty table gives an empty table, and other columns of
    ``docs`` are left out, so that none can clash.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())

    def score(texts: Iterable[str]) -> dict[str, list]:
        merger = _merger(rules.value)
        n_bytes: list[int] = []
        n_tokens: list[int] = []
        for run in slices(texts):
            n_bytes += [len(text.encode()) for text in run]
            n_tokens += merger.count_tokens(run)
        return {"n_bytes": n_bytes, "n_tokens": n_tokens}

    counted = map_texts(docs, score, "n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
