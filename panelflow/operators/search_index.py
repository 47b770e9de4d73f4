"""A word index over what comics say, sorted so that looking up a word reads little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.payload import lower_simple

WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits; none for NULL."""
    return F.coalesce(F.regexp_extract_all(lower_simple(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def search_index(dim: DataFrame) -> DataFrame:
    """One row per word and comic: occurrences, whether a title has it, and how many comics do.

    Counts are combined within each dimension row before any shuffle by word, so a
    word that nearly all comics hold is one row per comic.
    """
    def tagged(text: Column, in_title: bool) -> Column:
        return F.transform(words_of(text), lambda w: F.struct(w.alias("word"), F.lit(in_title).alias("in_title")))

    # a comic can have several rows, which count apart
    rows = dim.withColumn("row", F.monotonically_increasing_id()).select("comic_num", "row", F.explode(F.concat(
        tagged(F.col("title"), True), tagged(F.concat_ws(" ", "alt_text", "raw_transcript"), False))).alias("w"))
    per_row = rows.groupBy("comic_num", "row", "w.word").agg(
        F.count("*").alias("occurrences"), F.max("w.in_title").alias("in_title"))
    per_comic = per_row.groupBy("word", "comic_num").agg(
        F.max("occurrences").alias("occurrences"), F.max("in_title").alias("in_title"))
    comics = per_comic.groupBy("word").agg(F.count("*").alias("comics"))
    return per_comic.join(comics, "word").select("word", "comic_num", "occurrences", "in_title", "comics")


def write_index(index: DataFrame, path: str) -> None:
    """Write the index in word order, so that a filter on a word skips nearly all of it."""
    index.repartitionByRange("word", "comic_num").sortWithinPartitions("word", "comic_num").write.parquet(path)
