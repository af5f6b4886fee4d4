"""Similarity join of texts on the Jaccard coefficient of their word n-grams.

Candidates come from PartEnum signatures. Sets are grouped into bands of
similar size. Two sets of a band that are similar enough differ in at most
``k`` elements, so if the domain of all elements is cut into enough parts, one
part holds at most one of these differences. Each part is cut into thirds, and
at least two of its thirds are then the same in both sets. Every pair of thirds
is hashed to one signature, so similar sets always share one.

Most signatures belong to few sets. Their pairs are candidates if small profiles
of the two sets don't rule them out. The sets of a frequent signature form a
group around the smallest of them instead. Groups are compared exactly, with
their n-grams as columns of a matrix; large ones in blocks. Only links that tie
components together are written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.features import PLACES, hash_words, ngrams, spread, word_hashes
from orderlens.llm.texts import each_string
from orderlens.session import stage_result, stage_table

_THIRDS = 3
#: Sizes of the largest and smallest set of a band differ by about this factor.
_BAND = 1.25
#: Sets with one signature up to which all of their pairs are candidates.
FEW = 8
#: Parts of the domain that a set's profile counts.
PROFILE = 128
#: The name of the group that all frequent signatures with one centre form together.
FREQUENT = -1
#: Sets of a group up to which profiles are compared before texts are fetched.
SCREENED = 4096
#: Differences of profiles that are worked out at once, few enough for a processor's cache.
PROFILE_CELLS = 1 << 18
#: Bits of the map that screens texts by id, 16 MB in all, and of each of its rows.
SCREEN_BITS, SCREEN_ROW_BITS = 1 << 27, 1 << 15
#: Elements that the sets of one block may have together.
BLOCK_ELEMENTS = 1 << 20
#: Sets of one block, whose comparison takes a matrix of sets by sets.
BLOCK_SETS = 8192
#: Cells of that matrix that are worked out at once.
BLOCK_CELLS = 1 << 22


@dataclass
class Shingler:
    """Turns texts into sets of hashed runs of ``width`` words, in lower-case ASCII."""

    width: int
    hashes: dict = field(default_factory=word_hashes)

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the text's runs; of the whole text if it is shorter; none without words."""
        words = hash_words((text or "").encode().lower().split(), self.hashes)
        runs = np.sort(ngrams(words, min(self.width, len(words)))) if len(words) else words
        return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


class Signatures:
    """PartEnum signatures for sets whose Jaccard coefficient is at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.least, self.most = [1], []
        while self.least[-1] < 1 << 40:
            # A similar set may lie in the next band, but never beyond it.
            self.most.append(max(self.least[-1] * 100 // percent, int(self.least[-1] * _BAND)))
            self.least.append(self.most[-1] + 1)

    def of(self, elements: np.ndarray) -> np.ndarray:
        """The signatures of a set: those of its own band, and of the next if it can have partners there."""
        band = int(np.searchsorted(self.least, len(elements), side="right")) - 1
        found = [self._in_band(elements, band)]
        if 100 * len(elements) >= self.percent * self.least[band + 1]:
            found.append(self._in_band(elements, band + 1))
        return np.concatenate(found)

    def _in_band(self, elements: np.ndarray, band: int) -> np.ndarray:
        differences = (100 - self.percent) * 2 * self.most[band] // (100 + self.percent)
        if not differences:  # only equal sets are similar, and these are collapsed without signatures
            return np.empty(0, np.uint64)
        needed = differences // 2 + 1
        spare = needed // 8
        parts = needed + spare
        mixed = spread(elements + np.uint64(band))
        place = ((mixed >> np.uint64(32)) * np.uint64(parts * _THIRDS)) >> np.uint64(32)
        order = np.argsort(place)
        sums = np.append(np.uint64(0), np.cumsum(spread(mixed[order])))
        ends = np.searchsorted(place[order], np.arange(parts * _THIRDS + 1, dtype=np.uint64))
        third = (sums[ends[1:]] - sums[ends[:-1]]).reshape(parts, _THIRDS)
        count = np.diff(ends).reshape(parts, _THIRDS)
        others = third.sum(axis=1, keepdims=True, dtype=np.uint64) - third
        number = np.arange(parts * _THIRDS, dtype=np.uint64).reshape(parts, _THIRDS) + np.uint64(band << 40)
        signatures = spread(others * PLACES[0] + number * PLACES[1])
        # At least spare + 1 parts agree. Pairs of thirds with few elements say little, and go
        # as long as they spoil no more than the spare parts: of two sets, the one with the
        # higher limit has an agreeing part that is above the limits of both.
        size = count.sum(axis=1, keepdims=True) - count
        limit = np.partition(size.min(axis=1), spare)[spare]
        return signatures[size >= limit]


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, its set's size, a 128-bit hash of the set (null if it is empty), and its profile.

    The profile counts the set's elements in each of ``PROFILE`` parts of the
    domain, up to 255. Two sets differ by at least as much as their profiles.
    """

    def measure(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in source:
            sizes, highs, lows, profiles = [], [], [], []
            for text in each_string(batch.column("text")):
                own = shingler.shingles(text)
                high, low = (int(spread(own + place).sum(dtype=np.uint64).view(np.int64)) for place in PLACES[:2])
                sizes.append(len(own))
                highs.append(high if len(own) else None)
                lows.append(low if len(own) else None)
                parts = np.bincount((own % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
                profiles.append(np.minimum(parts, 255).astype(np.uint8).tobytes())
            whole = {"n_shingles": sizes, "high": highs, "low": lows}
            arrays = {name: pa.array(own, pa.int64()) for name, own in whole.items()}
            columns = {"doc_id": batch.column("doc_id")} | arrays | {"profile": pa.array(profiles, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(measure, "doc_id bigint, n_shingles bigint, high bigint, low bigint, profile binary")


def candidate_pairs(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``center``, ``doc_id`` and ``grouped`` for sets with a common signature.

    Up to ``FEW`` sets with one signature give all their pairs. Of more sets
    each is paired with the smallest id alone, as one group to be compared
    together, and ``grouped`` is true. A task sends the signatures of equal
    sets once.
    """

    def sign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signatures, seen = Shingler(width), Signatures(percent), set()
        for batch in source:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), each_string(batch.column("text"))):
                own = shingler.shingles(text)
                if not len(own) or (mark := xxhash.xxh3_128_digest(own.tobytes())) in seen:
                    continue
                seen.add(mark)
                ids.append(doc_id)
                found.append(signatures.of(own).view(np.int64))
            for start in range(0, len(ids), 2_000):
                some = found[start : start + 2_000]
                yield pa.RecordBatch.from_pydict(
                    {
                        "signature": np.concatenate(some),
                        "doc_id": np.repeat(ids[start : start + 2_000], [len(own) for own in some]),
                    }
                )

    def pair(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by signature and id. A batch's last signature waits for the next batch, unless it is frequent."""
        signature, doc_id, frequent, center = np.empty(0, np.int64), np.empty(0, np.int64), None, 0
        for batch in chain(source, [None]):
            if batch is not None:
                signature = np.append(signature, batch.column("signature").to_numpy())
                doc_id = np.append(doc_id, batch.column("doc_id").to_numpy())
            if not len(signature):
                continue
            start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            length = np.diff(np.append(start, len(signature)))
            many, centers = length > FEW, doc_id[start]
            if signature[0] == frequent:
                many[0], centers[0] = True, center
            done = len(signature) if batch is None or many[-1] else start[-1]
            frequent, center = (signature[-1], centers[-1]) if many[-1] else (None, 0)
            many, centers, start = (np.repeat(own, length)[:done] for own in (many, centers, start))
            row = np.arange(done)
            pairs = [np.stack([centers[many], doc_id[:done][many], np.ones(many.sum(), np.int64)])]
            for back in range(1, FEW):
                later = row[~many & (row - start >= back)]
                pairs.append(np.stack([doc_id[later - back], doc_id[later], np.zeros(len(later), np.int64)]))
            found = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_pydict({"center": found[0], "doc_id": found[1], "grouped": found[2] == 1})
            signature, doc_id = signature[done:], doc_id[done:]

    signed = docs.mapInArrow(sign, "signature bigint, doc_id bigint")
    by_signature = signed.repartition(F.col("signature")).sortWithinPartitions("signature", "doc_id")
    pairs = by_signature.mapInArrow(pair, "center bigint, doc_id bigint, grouped boolean")
    return pairs.groupBy("center", "doc_id").agg(F.max("grouped").alias("grouped"))


def may_be_similar(profiles: np.ndarray, sizes: np.ndarray, rows: slice, percent: int) -> np.ndarray:
    """Whether each set of ``rows`` can be similar to each of all sets, by their profiles."""
    # 128 differences of at most 255 stay within 16 bits.
    apart = np.abs(profiles[rows, None] - profiles).sum(axis=2, dtype=np.int16).astype(np.int64)
    return (100 + percent) * apart <= (100 - percent) * (sizes[rows][:, None] + sizes)


def drop_unlike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members ``(center, node)`` of each group that may be similar to another member.

    ``pairs`` has ``center``, ``node`` and ``grouped``. A pair that isn't part
    of a frequent signature's group stands for itself. The centre is a member
    of its own group.

    The members of a large family of copies share signatures in many ways, and so
    belong to many groups. Two members with the same ``home``, the first of all
    frequent groups that a set is in, are compared there and don't keep each
    other in any further group. Groups of more than ``SCREENED`` sets stay as they
    are, unless all of their members have the same home elsewhere.
    """

    def check(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group, so each group is in memory for itself."""
        rows = (row for batch in source for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        kept: list[tuple[int, int]] = []
        for (center, name), group in groupby(rows, key=lambda row: row[:2]):
            home = center if name == FREQUENT else None
            members = list(islice(group, SCREENED + 1))
            if len(members) > SCREENED:
                waiting = [(center, member[2]) for member in members]
                homes = {member[3] for member in members}
                for member in group:
                    waiting.append((center, member[2]))
                    homes.add(member[3])
                    if len(waiting) > 1_000_000 or len(waiting) > 50_000 and homes != {member[3]}:
                        yield _pairs(waiting, "center", "node")
                        waiting, homes = [], {None}
                if len(homes) > 1 or homes & {home, None}:
                    kept += waiting
            else:
                homes = np.array([member[3] for member in members])
                sizes = np.array([member[4] for member in members])
                profiles = np.frombuffer(b"".join(member[5] for member in members), np.uint8)
                profiles = profiles.reshape(-1, PROFILE).astype(np.int16)
                step = max(1, PROFILE_CELLS // profiles.size)
                for start in range(0, len(members), step):
                    some = slice(start, start + step)
                    company = may_be_similar(profiles, sizes, some, percent)
                    company &= (homes[some, None] != homes) | (homes == home)
                    np.fill_diagonal(company[:, start:], False)
                    kept += [(center, members[start + i][2]) for i in np.flatnonzero(company.any(axis=1)).tolist()]
            if len(kept) > 50_000:
                yield _pairs(kept, "center", "node")
                kept = []
        yield _pairs(kept, "center", "node")

    # A single pair is a group under its node's name; the sets of a centre's frequent signatures are one group.
    groups = pairs.select("center", F.when(F.col("grouped"), FREQUENT).otherwise(F.col("node")).alias("name"), "node")
    groups = groups.union(groups.select("center", "name", F.col("center").alias("node")).distinct())
    homes = groups.where(F.col("name") == FREQUENT).groupBy("node").agg(F.min("center").alias("home"))
    known = sets.join(homes, "node", "left").withColumn("home", F.coalesce("home", "node"))
    keyed = groups.join(known, "node").select("center", "name", "node", "home", "n_shingles", "profile")
    sorted_groups = keyed.repartition("center", "name").sortWithinPartitions("center", "name")
    return sorted_groups.mapInArrow(check, "center bigint, node bigint").distinct()


def screen_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids(doc_id)``, and maybe some others.

    It saves a following join the shuffle of most texts. The ids are marked in a
    bit map that is broadcast, at most ``SCREEN_BITS`` however many there are. With
    very many ids more of the other rows pass; none that is wanted is lost.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SCREEN_BITS))
    row = F.floor(place / SCREEN_ROW_BITS).alias("map_row")
    bit = (place % SCREEN_ROW_BITS).alias("map_bit")
    marked = ids.select(row, bit).repartition("map_row").groupBy("map_row")
    bit_map = marked.agg(F.bitmap_construct_agg("map_bit").alias("map_bits"))
    byte = F.conv(F.hex(F.expr("substring(map_bits, int(map_bit div 8) + 1, 1)")), 16, 10).cast("bigint")
    placed = docs.select("*", row, bit).join(F.broadcast(bit_map), "map_row")
    return placed.where(F.getbit(byte, (F.col("map_bit") % 8).cast("int")) == 1).select(docs.columns)


def blocks_needed() -> Column:
    """Of a group's sets: the blocks that hold them within ``BLOCK_ELEMENTS`` and ``BLOCK_SETS``."""
    return F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_ELEMENTS, F.count("*") / BLOCK_SETS))


def similar(sets: list[np.ndarray], rows: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set of ``rows`` (positions) is similar to each of all ``sets``, as a matrix."""
    sizes = np.array([len(own) for own in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    linked, step = np.empty((len(rows), len(sets)), bool), max(1, min(4096, BLOCK_CELLS // len(sets)))
    for first in range(0, len(rows), step):
        some = rows[first : first + step]
        common = np.zeros((len(some), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, [start, start + step])
            part = np.zeros((len(sets), step), np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            common += part[some] @ part.T
        linked[first : first + step] = 100 * common >= percent * (sizes[some][:, None] + sizes - common)
    return linked


def ties_within(ids: list[int], linked: np.ndarray) -> list[tuple[int, int]]:
    """An edge from each id to the smallest one that ``linked`` reaches from it; its diagonal is filled."""
    np.fill_diagonal(linked, True)
    label, before, step = np.array(ids), None, max(1, BLOCK_CELLS // len(ids))
    while before is None or (label != before).any():
        before = label
        parts = (linked[start : start + step] for start in range(0, len(ids), step))
        label = np.concatenate([np.where(part, before, np.iinfo(np.int64).max).min(axis=1) for part in parts])
    return [(int(a), int(b)) for a, b in zip(label, ids, strict=True) if a != b]


def compare_blocks(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges among the texts of each block; rows come sorted by block and have a set's text and component.

    In a block with rows that are ``open``, only these are compared with the
    others, and one edge for each pair of components suffices.
    """

    def rows(source: Iterator[pa.RecordBatch], shingler: Shingler) -> Iterator[tuple]:
        for batch in source:
            for start in range(0, batch.num_rows, 64):
                *plain, texts = (column.to_pylist() for column in batch.slice(start, 64).columns)
                for *row, text in zip(*plain, texts, strict=True):
                    yield *row, shingler.shingles(text)

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: list[tuple[int, int]] = []
        for _, block in groupby(rows(source, Shingler(width)), key=lambda row: row[:3]):
            *_, is_open, ids, components, sets = map(list, zip(*block, strict=True))
            asked = np.flatnonzero(is_open)
            if len(asked) in (0, len(ids)):
                edges += ties_within(ids, similar(sets, np.arange(len(ids)), percent))
            else:
                reached = np.array(components)
                for a, linked in zip(asked.tolist(), similar(sets, asked, percent), strict=True):
                    edges += [(ids[a], b) for b in np.unique(reached[linked]).tolist()]
            if len(edges) > 10_000:
                yield _pairs(edges, "a", "b")
                edges = []
        yield _pairs(edges, "a", "b")

    return compare


def _pairs(rows: list[tuple[int, int]], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(names, np.array(rows, np.int64).reshape(-1, 2).T, strict=True)))


def similar_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: the size of its set, and its component of similar texts.

    A text's set holds its distinct runs of ``width`` words, with A-Z in lower
    case; a shorter text is one run. Two texts link when their sets have a
    Jaccard coefficient of at least ``percent`` / 100. ``component_id`` is the
    smallest ``doc_id`` that links reach, itself included. No link is lost, and
    there is no limit on the size of a group.

    Null texts and texts without words have an empty set and link with
    nothing. Equal texts, and so repeated rows, are linked. ``doc_id`` must be
    a number; rows without one are left out. An empty table gives an empty
    result; other columns are left out.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").where("doc_id is not null")
    spark = docs.sparkSession
    nodes = stage_result(spark, "shingle-nodes", lambda: equal_sets(docs, width))
    components = stage_result(spark, "similar-components", lambda: linked_nodes(docs, nodes, width, percent))
    found = nodes.join(components, "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def equal_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``profile``, and ``node``, the smallest id with the same set."""
    sized = stage_table(shingle_sets(docs, width), "shingle-sets")
    first = sized.where("high is not null").groupBy("high", "low").agg(F.min("doc_id").alias("node"))
    node = F.coalesce("node", "doc_id").alias("node")
    return sized.join(first, ["high", "low"], "left").select("doc_id", "n_shingles", node, "profile")


def linked_nodes(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every node of :func:`equal_sets` that links to another."""

    def node_of(name: str) -> DataFrame:
        return nodes.select(F.col("doc_id").alias(name), F.col("node").alias(f"{name}_node")).distinct()

    pairs = stage_table(
        candidate_pairs(docs, width, percent)
        .join(node_of("center"), "center")
        .withColumnRenamed("doc_id", "member")
        .join(node_of("member"), "member")
        .where("center_node != member_node")
        .groupBy(F.col("center_node").alias("center"), F.col("member_node").alias("node"))
        .agg(F.max("grouped").alias("grouped")),
        "candidate-pairs",
    )
    sets = nodes.where("doc_id = node").select("node", "n_shingles", "profile").dropDuplicates(["node"])
    members = stage_table(drop_unlike(pairs, sets, percent), "similar-stars")

    wanted = members.select(F.col("node").alias("doc_id"))
    texts = screen_by_id(docs, wanted).join(wanted.distinct(), "doc_id").dropDuplicates(["doc_id"])
    sizes = sets.select("node", "n_shingles")
    texts = stage_table(texts.withColumnRenamed("doc_id", "node").join(sizes, "node"), "similar-texts")
    members = members.join(texts.select("node", "n_shingles"), "node")
    blocks = members.groupBy("center").agg(blocks_needed().alias("blocks"))
    members = members.join(blocks, "center").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = stage_table(members, "similar-members")

    def compare(rows: DataFrame) -> DataFrame:
        """Edges within the blocks of ``rows(center, left, block, open, node, component)``."""
        keys = ["center", "left", "block"]
        dealt = rows.join(texts.select("node", "text"), "node").repartition(*keys).sortWithinPartitions(*keys)
        dealt = dealt.select(*keys, "open", "node", "component", "text")
        return dealt.mapInArrow(compare_blocks(width, percent), "a bigint, b bigint")

    alone = members.selectExpr("center", "0L as left", "block", "false as open", "node", "node as component")
    edges = stage_table(compare(alone), "similar-edges")
    components = connected_components(edges)

    # What a block has tied to its group's centre needs no comparison with other blocks.
    # A centre that is like no other member is in no block; then every member needs it.
    wide = members.where("blocks > 1").join(components, "node", "left")
    wide = wide.withColumn("component", F.coalesce("component", "node"))
    centers = wide.where("center = node").select("center", F.col("component").alias("of_center"))
    wide = wide.join(centers, "center", "left")
    wide = wide.withColumn("apart", ~F.col("component").eqNullSafe(F.col("of_center")))
    lefts = wide.where("apart").groupBy("center").agg(blocks_needed().alias("lefts"))
    wide = stage_table(wide.join(lefts, "center"), "similar-wide")
    if not wide.isEmpty():
        others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        asked = wide.where("apart").select(
            "center", F.pmod(F.xxhash64("node"), "lefts").alias("left"), others, F.lit(True).alias("open"), "node", "component"
        )
        every_left = F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("left")
        every = wide.select("center", every_left, "block", F.lit(False).alias("open"), "node", "component")
        components = connected_components(edges.union(compare(asked.union(every))))
    return components
