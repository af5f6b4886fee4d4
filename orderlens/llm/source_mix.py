"""Mix sources to target weights, in fixed-length blocks.

The words of each source form one stream, cut into blocks of equal length. The
output consists of shards of equally many slots. Each shard draws how many of
its slots every source fills from a multinomial distribution. The slots of a
source then pass over its blocks, each pass in a pseudorandom order of its own:
no block is taken twice before all others were taken once, and a pass that ends
early has taken blocks from the whole source. Slots and blocks are joined by
block number. Only numbers are shuffled, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.features import PLACES, spread
from orderlens.llm.texts import WORD_PATTERN, text_or_empty
from orderlens.operators.keys import running_total
from orderlens.session import stage_table

SHARD_SLOTS = 1 << 16


def word_count(column: str = "text") -> Column:
    """The number of words of a text; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("bigint")


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``, but give none over ``most`` times its size.

    What a source can't take is shared among the others by weight, until no
    share is above its limit.
    """
    shares, free = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size}
    rest = float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if rest * weights[i] / total > most * sizes[i]}
        for i in over or free:
            shares[i] = most * sizes[i] if over else rest * weights[i] / total
        if not over:
            break
        rest -= sum(shares[i] for i in over)
        free -= over
    return shares


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, evaluated at ``index``.

    A four-round Feistel network permutes the next power of four; values
    outside the range are permuted again until they fall inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value = index.astype(np.uint64)
    outside = np.ones(len(value), bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for turn in range(4):
            left, right = right, left ^ (spread(right * PLACES[turn] + np.uint64(seed)) & mask)
        value[outside] = (left << half) | right
        outside = value >= size
    return value.astype(np.int64)


@dataclass(frozen=True)
class MixPlan:
    """For each source by number: its blocks, and how many slots it is to fill and has drawn."""

    blocks: np.ndarray
    quota: np.ndarray
    seed: int
    drawn: np.ndarray | None = None

    def draw(self, shard: int) -> np.ndarray:
        """The slots of ``shard`` that each source fills."""
        total = int(self.quota.sum())
        slots = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
        return np.random.default_rng([self.seed, shard]).multinomial(slots, self.quota / total)

    def blocks_of(self, source: int, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Source and block of the source's drawn slots from ``first`` on.

        Draws miss a quota by a little. Slots that a source has drawn beyond
        its quota, spread over all shards by the permutation, go to the
        sources that drew too few.
        """
        own = permute(np.arange(first, first + count), int(self.drawn[source]), self.seed + source)
        sources = np.full(count, source)
        extra = np.maximum(0, self.drawn - self.quota)
        missing = np.cumsum(np.maximum(0, self.quota - self.drawn))
        over = own >= self.quota[source]
        handed_on = own[over] - self.quota[source] + extra[:source].sum()
        taker = np.searchsorted(missing, handed_on, side="right")
        sources[over] = taker
        own[over] = self.quota[taker] - (missing[taker] - handed_on)
        turns, blocks = own // self.blocks[sources], np.empty(count, np.int64)
        for taker, turn in np.unique(np.stack([sources, turns]), axis=1).T.tolist():
            some = (sources == taker) & (turns == turn)
            size = int(self.blocks[taker])
            blocks[some] = permute(own[some] % size, size, self.seed + taker + (turn + 1) * len(self.blocks))
        return sources, blocks


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3,
    block_words: int = 128,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, text)`` so that each source has its share of all words.

    Sources, in code point order and null last, take ``weights`` in turn,
    beginning again after the last one. The mix is as long as the input. No
    source, and so no document, is repeated more than ``most`` times (a whole
    number); what this keeps from a source goes to the others.

    Returns two tables.

    Rows that repeat a ``doc_id`` or lack one are told apart by ``row_id``, a
    column that must differ in every row; both tables have it if ``docs`` does.

    * spans, the mix itself: ``shard``, ``slot``, ``source``, ``doc_id``,
      ``first_word`` and ``n_words``. The spans of a slot make up its block;
    * sizes: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``.

    The same input and seed give the same mix. Null and empty texts have size
    0 and are in no span. Repeated rows are documents of their own. Empty
    tables give empty ones; other columns are left out. The driver holds one
    row per source; their number must be one that a list of weights can have.
    """
    spark = docs.sparkSession
    ids = [name for name in ("doc_id", "row_id") if name in docs.columns]
    sized = stage_table(docs.select(*ids, "source", word_count().alias("size")), "mix-sizes")
    order = [F.col("source").asc_nulls_last(), F.col("doc_id"), F.col("size"), *map(F.col, ids[1:])]
    placed = running_total(sized, order, "size", "end")

    found = {r["source"]: r["size"] for r in placed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    size = np.array([found[name] for name in names], np.int64)
    target = np.array(share_out(size.tolist(), [weights[i % len(weights)] for i in range(len(names))], most))
    table = [
        (i, name, int(n), float(t), int(end - n))
        for i, (name, n, t, end) in enumerate(zip(names, size, target, np.cumsum(size)))
    ]
    sources = F.broadcast(
        spark.createDataFrame(table, "number int, name string, source_size bigint, target double, begin bigint")
    )
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("name")))
    sizes = placed.select(*ids, "source", "size", "source_size", "target")

    blocks = -(-size // block_words)
    quota = np.rint(target * blocks / np.maximum(size, 1)).astype(np.int64)
    slots = draw_slots(docs, MixPlan(np.maximum(blocks, 1), np.minimum(quota, int(most) * blocks), seed))

    start = F.col("end") - F.col("size") - F.col("begin")
    last = F.col("end") - F.col("begin") - 1
    covered = F.sequence(F.floor(start / block_words), F.floor(last / block_words))
    pieces = placed.where("size > 0").select(
        *ids, "source", "number", start.alias("start"), last.alias("last"), F.explode(covered).alias("block")
    )
    first = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("last") + 1, (F.col("block") + 1) * block_words)
    pieces = pieces.select(
        "number", "block", *ids, "source", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words")
    )
    spans = slots.join(pieces, ["number", "block"])
    return spans.select("shard", "slot", "source", *ids, "first_word", "n_words"), sizes


def draw_slots(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """The source number and block of every slot of every shard."""
    total = int(plan.quota.sum())
    shards = docs.sparkSession.range(-(-total // SHARD_SLOTS)).withColumnRenamed("id", "shard")

    def draw(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for shard in batch.column("shard").to_pylist():
                counts = plan.draw(shard)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": np.full(len(counts), shard),
                        "number": np.arange(len(counts), dtype=np.int32),
                        "count": counts,
                        "first_slot": np.cumsum(counts) - counts,
                    }
                )

    draws = shards.mapInArrow(draw, "shard bigint, number int, count bigint, first_slot bigint")
    drawn = np.zeros(len(plan.quota), np.int64)
    for row in draws.groupBy("number").agg(F.sum("count").alias("n")).collect():
        drawn[row["number"]] = row["n"]
    done = MixPlan(plan.blocks, plan.quota, plan.seed, drawn)
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = draws.withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where("count > 0")

    def fill(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in batch.to_pylist():
                numbers, blocks = done.blocks_of(row["number"], row["first"], row["count"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": np.full(len(numbers), row["shard"]),
                        "slot": row["first_slot"] + np.arange(len(numbers)),
                        "number": numbers.astype(np.int32),
                        "block": blocks,
                    }
                )

    # The draws are few, but each becomes thousands of slots: deal them out to many tasks.
    dealt = numbered.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard", "number")
    # Spark guesses the size of the slots from that of the draws, and would broadcast them.
    return dealt.mapInArrow(fill, "shard bigint, slot bigint, number int, block bigint").hint("merge")


def mixed_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The texts of ``spans`` cut out of ``docs``, one row per span, with the columns of ``docs``.

    White space between the words of a span stays as it is. ``n_chars``, where
    ``docs`` has it, becomes the length of the piece. Spans belong to the row with
    their ``row_id``; without that column every ``doc_id`` must be there only once.
    """
    word = re.compile(WORD_PATTERN)

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                pieces, rows = [], []
                for row, (text, takes) in enumerate(zip(some.column("text").to_pylist(), some.column("_spans").to_pylist())):
                    bounds = [m.span() for m in word.finditer(text)]
                    pieces += [text[bounds[t["first"]][0] : bounds[t["first"] + t["n"] - 1][1]] for t in takes]
                    rows += [row] * len(takes)
                # Whole texts aren't copied for each of their pieces.
                own = some.select([name for name in names if name != "text"]).take(pa.array(rows, pa.int32()))
                cut_out = pa.array(pieces, pa.string())
                columns = {name: cut_out if name == "text" else own.column(name) for name in names}
                if "n_chars" in names:
                    columns["n_chars"] = pa.array(map(len, pieces), own.column("n_chars").type)
                yield pa.RecordBatch.from_pydict(columns)

    names = docs.columns
    key = "row_id" if "row_id" in names else "doc_id"
    spans = spans.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot", F.col("first_word").alias("first"), F.col("n_words").alias("n"))))
        .alias("_spans")
    )
    return docs.where("text is not null").join(spans.hint("merge"), key).select(*names, "_spans").mapInArrow(cut, docs.schema)
