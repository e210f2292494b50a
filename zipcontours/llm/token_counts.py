"""Token totals for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage

#: Lengths are summed in blocks, then over the blocks, so no task sorts all of them.
BLOCK = 1024


def length_histogram(lengths: DataFrame, length: Column) -> DataFrame:
    """One row per length that occurs, read as a context limit of that many tokens.

    ``n_docs`` have exactly this length and ``n_longer`` more; ``share_within`` is the share of all
    documents that fit. ``tokens_within`` are the tokens of fitting documents,
    ``tokens_truncated`` what is left if longer ones are cut at the limit, ``tokens_total`` all
    tokens. For a limit between two rows take the row below: the documents are the same, and cutting
    keeps ``n_longer`` tokens more per step. An empty table has no rows.
    """
    # Written once: the lengths may come from a tokenizer, which each use or filter of them would run again.
    found = cut_lineage(lengths.groupBy(length.cast("long").alias("length")).agg(F.count("*").alias("n_docs")))
    counts = (found.where("length is not null")
              .withColumns({"_block": F.floor(F.col("length") / BLOCK), "_tokens": F.col("length") * F.col("n_docs")}))
    every = Window.partitionBy()
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("_block").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
              .select("_block", F.sum("_d").over(every).alias("_docs"), F.sum("_t").over(every).alias("tokens_total"),
                      F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_docs_later"),
                      F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_tokens_later")))
    longer = Window.partitionBy("_block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = counts.join(blocks, "_block").withColumns({
        "n_longer": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("_docs_later"),
        "_tokens_longer": F.coalesce(F.sum("_tokens").over(longer), F.lit(0)) + F.col("_tokens_later")})
    within = F.col("tokens_total") - F.col("_tokens_longer")
    return suffix.select(
        F.col("length").alias("context_limit"), "n_docs", "n_longer",
        (1 - F.col("n_longer") / F.col("_docs")).alias("share_within"), within.alias("tokens_within"),
        (within + F.col("n_longer") * F.col("length")).alias("tokens_truncated"), "tokens_total")
