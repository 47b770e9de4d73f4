"""From raw documents to packed training sequences, one written table per stage.

``run(spark, folder)`` reads ``documents`` and ``labels`` of a folder of Parquet
tables and applies the stages in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import near_dedup, packing, quality, site_lines, substring_dedup
from panelflow.llm.tables import written

LEAST_SCORE = 0.5
#: Share of a source's documents above which a line is boilerplate.
LINE_RATIO = 0.1


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, scores as good."""
    trees = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = max(docs.columns, key=len) + "_score"
    return quality.scored(docs, trees, name=score).filter(F.col(score) >= LEAST_SCORE).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many documents of their source share; copied texts stay whole."""
    return _measured(site_lines.drop_boilerplate(docs, F.col("source"), ratio=LINE_RATIO, spare_copies=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares 80 % of its runs of five words."""
    kept = near_dedup.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    new = max(docs.columns, key=len) + "_cut"
    cut = substring_dedup.cut_repeats(docs).select("doc_id", F.col("text").alias(new))
    return _measured(docs.drop("text").join(cut, "doc_id").withColumnRenamed(new, "text").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer)
                        .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the written result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
