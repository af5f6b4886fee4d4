"""Prepare a corpus for training: drop poor texts and copies, mix the sources, encode.

``run(spark, data_dir)`` applies the stages to the documents table of a folder.
Each stage takes what the one before it kept, and its result is written to the
shared folder before the next begins, so a lost executor costs one stage at most.

Ids may be missing or repeated. The first stage therefore gives every row a number of
its own, by which the later ones tell rows apart until the mix cuts them into pieces.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import find_copies
from orderlens.llm.jaccard_join import similar_components
from orderlens.llm.jobs import documents, tokenizer_file
from orderlens.llm.quality_rules import judge_quality, train_quality_model
from orderlens.llm.source_mix import mix_sources, mixed_texts
from orderlens.llm.texts import text_or_empty
from orderlens.llm.word_bpe import encode_texts
from orderlens.session import stage_result, stage_table

#: The number of a row. A column of this name in the input is replaced.
ROW = "_corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``; if an earlier stage hasn't added it, written so that every later read finds the same."""
    if ROW in docs.columns:
        return docs
    return stage_table(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, with ``ROW`` in the place of ``doc_id``."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _first_of_each(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """One document for each group of ``groups(row, group)``: the first by ``order``, then by id, a missing id last."""
    rank = F.struct(*order, F.col("doc_id").isNull(), "doc_id", ROW).alias("rank")
    ranked = docs.select(ROW, rank).join(groups.toDF(ROW, "group_id"), ROW)
    first = ranked.groupBy("group_id").agg(F.min("rank").alias("rank")).select(F.col(f"rank.{ROW}"))
    return docs.join(first, ROW, "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, in one pass over the texts."""
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    others = F.struct(*(name for name in rows.columns if name != "text")).alias("doc_id")
    judged = judge_quality(rows.select(others, "text"), model, keep_text=True)
    return judged.where("kept").select("doc_id.*", "text").select(rows.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts, the one with the most characters."""
    docs = _numbered(docs)
    return _first_of_each(docs, find_copies(_by_row(docs)).select("doc_id", "keep_id"), -F.length(text_or_empty()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of similar texts."""
    docs = _numbered(docs)
    return _first_of_each(docs, similar_components(_by_row(docs)).select("doc_id", "component_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and repeat or leave out pieces until each source has its share."""
    docs = _numbered(docs)
    others = F.struct(*(name for name in docs.columns if name not in (ROW, "text"))).alias("others")
    rows = docs.select(F.col(ROW).alias("doc_id"), "source", "text", others)
    spans, _ = mix_sources(rows, block_words=1024)
    pieces = mixed_texts(rows, spans).select("text", "others.*")
    if "n_chars" in docs.columns:
        pieces = pieces.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return pieces.select([name for name in docs.columns if name != ROW])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece, with the text that they decode to."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("word BPE", encode),
]


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stage_result(spark, name.replace(" ", "-"), partial(stage, spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from the documents table of ``data_dir``; tables between the stages are removed at the end."""
    return stage_result(spark, "encoded-corpus", partial(_encoded, spark, data_dir))
