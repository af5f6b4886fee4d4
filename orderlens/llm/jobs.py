"""Jobs of ``(spark, data_dir)``: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import find_copies
from orderlens.llm.jaccard_join import similar_components
from orderlens.llm.language_id import identify_language, train_language_model
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality_rules import judge_quality, train_quality_model
from orderlens.llm.resampling import resample
from orderlens.llm.rule_ensemble import score_quality
from orderlens.llm.source_mix import mix_sources
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.vector_codes import encode_vectors, fit_codebooks
from orderlens.llm.word_bpe import encoding_digests
from orderlens.session import stage_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and which exceed a context of 1024 tokens."""
    return count_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def word_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word vocabulary; digests of ids and decoded text."""
    return encoding_digests(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as matrices of packed 2048-token sequences."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"), seq_len=2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from a model of those that aren't held out.

    A quarter of the documents, chosen by a checksum of their id, is held out
    of training, so that accuracy can be measured on them.
    """
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    predicted = identify_language(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with a classifier fitted on the labels table."""
    docs = documents(spark, data_dir)
    return judge_quality(docs, train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def mixed_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = documents(spark, data_dir).withColumn("row_id", F.monotonically_increasing_id())
    spans, sizes = mix_sources(docs)
    taken = spans.groupBy("row_id").agg(F.sum("n_words").alias("taken")).hint("merge")
    return (
        sizes.join(taken, "row_id", "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return find_copies(documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word runs."""
    return similar_components(documents(spark, data_dir), width=4, percent=85)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, eight parts of four bits each, with their errors by vector and by label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    books = fit_codebooks(vectors)
    codes = stage_table(encode_vectors(vectors, books, carried=("vec_id", "label")), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    components = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by rules learned from the labels table.

    The labels of a third of the documents, chosen by a checksum of their id, are
    held out of training, so that the scores can be judged by them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_quality(documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents in favour of those that read like the benchmark's texts."""
    return resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
