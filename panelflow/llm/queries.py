"""The corpus operators applied to whole tables of a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import (
    collocations, divergence, exact_search, near_dedup, packing, piece_codec, quality, sharding, site_lines,
    substring_dedup, swap_packing, token_counts, vector_dedup,
)
from panelflow.llm.tables import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of all web pages without the lines that more than a tenth of their host's pages hold."""
    host = F.lower(F.expr("try_parse_url(url, 'HOST')"))
    pages = _table(spark, folder, "pages").select(
        "page_id", "url", host.alias("host"), site_lines.html_lines(F.col("html")).alias("text"))
    # written, as the text is read twice and costs far more to extract than to store
    return site_lines.drop_boilerplate(written(pages, "page-text"), F.col("host"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their distinct runs of four words."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=4, percent=80)


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector id, on components in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = _table(spark, folder, "embeddings").filter(exact_search.finite(F.col("embedding")))
    return exact_search.top_k(vectors.select("vec_id", steps.alias("embedding")), F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.93 or more."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return piece_codec.encode(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     _vocabulary("byte_bpe_50k.tiktoken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to passages of 13 words held by earlier documents."""
    cut = substring_dedup.cut_repeats(_table(spark, folder, "documents"))
    words = F.regexp_replace(F.trim(F.col("text"), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a classifier that never sees the held-out quarter's labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = quality.train(docs, labels.filter(~held_out))
    return quality.scored(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def documents_in_fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, cut only if longer than a sequence, lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), end_id=0,
                                  cut=swap_packing.whole_lengths)
    piece = F.floor(F.col("start") / swap_packing.CAPACITY).cast("int").alias("piece")
    return swap_packing.pack(pieces.select("doc_id", piece, "start", "length", F.crc32("ids").alias("ids_crc32")))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and each source's most typical terms."""
    return divergence.divergence(_table(spark, folder, "documents"))
