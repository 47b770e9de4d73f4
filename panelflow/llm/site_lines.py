"""Boilerplate lines of a site, dropped by the share of its pages that hold them.

Everything is built-in column functions.  Lines are counted as 64-bit hashes per
(site, line), so a large site is spread over all tasks.  A page's lines are then
compared with its site's boilerplate, which is small for any site: lines on more
than a share r of the pages number at most the average lines of a page over r.

Results in particular cases: a null text stays null and an empty one empty; rows
without a site keep all lines; blank lines stay; a line repeated within a page
counts once; repeated rows count as pages of their own; a line on a single page
stays, as it is no one else's; an empty table gives an empty result.  All other columns pass through unchanged, whatever their names.

A text that many pages of a site copy has common lines too.  With ``spare_copies``
these stay, for a later step to reduce the copies to one: a line then goes only if
enough pages hold it beside mostly other text, and no page loses all its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import written

BLOCKS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
          "head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul")


def html_lines(html: Column) -> Column:
    """Visible text of a page, one line for each block element."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, rf"(?i)\s*</?(?:{BLOCKS})\b[^>]*>\s*", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(text, "<[^>]*>", ""), "\n{2,}", "\n"), F.lit("\n"))


def drop_boilerplate(pages: DataFrame, site: Column, text_col: str = "text", ratio: float = 0.1,
                     spare_copies: bool = False) -> DataFrame:
    """Drop each line that more than ``ratio`` of its site's pages hold; keeps all columns and rows."""
    whole = pages.select(F.struct("*").alias("row"), site.alias("site"))
    text = F.col("row")[text_col]
    lines = F.split(text, "\n")
    hashed = F.transform(F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x))
    sites = whole.groupBy("site").agg(F.count("*").alias("all_pages"))

    def common_lines(held: DataFrame) -> DataFrame:
        """The common ones of each site's lines, given as one row for each page that holds them."""
        counted = held.groupBy("site", "line").agg(F.count("*").alias("pages")).filter("pages > 1")
        common = (counted.join(sites, "site").filter(F.col("pages") > ratio * F.col("all_pages"))
                  .groupBy("site").agg(F.collect_list("line").alias("common")))
        # written first, so that Spark knows its size and need not shuffle the pages if it is small
        return written(common, "boilerplate")

    def length(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda n, x: n + F.length(F.trim(x)))

    common = common_lines(whole.filter(F.col("site").isNotNull())
                          .select("site", F.explode(F.array_distinct(hashed)).alias("line")))
    if spare_copies:
        shared = F.filter(lines, lambda x: F.array_contains("common", F.xxhash64(x)))
        common = common_lines(whole.join(common, "site").filter(2 * length(shared) <= length(lines))
                              .select("site", F.explode(F.array_intersect(hashed, "common")).alias("line")))
    kept = F.array_join(F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("common", F.xxhash64(x))),
                        "\n")
    whole_text = F.col("common").isNull()
    if spare_copies:
        whole_text |= F.trim(kept, F.lit(" \n")) == ""
    cleaned = F.when(whole_text, text).otherwise(kept)
    return whole.join(common, "site", "left").select(
        *[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in pages.columns])
