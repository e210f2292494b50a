"""Allow and block rules for urls, as a sort-merge range join.

A host is written with its labels reversed (``m.example.net`` as ``net.example.m.``), so a rule's
host and all its subdomains are one interval of the sorted keys. Urls and rules are sorted
together, and a sweep over them keeps the rules whose interval is open on a stack: intervals are
nested or apart, never crossing. Cutting the sorted rows into tasks closes no interval: each task
first gets the rules that were open where it starts, found by an equality join on the parents of
its first key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z);
    empty for NULL and for urls without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _parents(key: Column) -> Column:
    """The keys of a host and of every domain above it."""
    labels = F.split(key, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                       lambda i: F.concat(F.array_join(F.slice(labels, F.lit(1), i), "."), F.lit(".")))


class _Open:
    """The rules of one host whose interval is open, by path."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, path: str, rule: tuple) -> None:
        # Of rules with the same host and path, "block" holds.
        self.rules[path] = max(self.rules.get(path, rule), rule, key=lambda r: r[1] == "block")
        self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def longest(self, path: str) -> tuple[int, tuple] | None:
        for n in self.lengths:
            if n <= len(path) and (rule := self.rules.get(path[:n])):
                return n, rule
        return None


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, stack = None, []
    for batch in batches:
        rules, verdicts, urls = [], [], []
        small = [batch.column(c).to_pylist() for c in ("part", "key", "is_url", "path", "rule", "verdict")]
        for p, key, is_url, path, rule, verdict in zip(*small, strict=True):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            urls.append(is_url)
            if is_url:
                # Longest rule text; of equals the one with the longer host, which is deeper down.
                found = [(n + len(o.key), i, r) for i, o in enumerate(stack) if (hit := o.longest(path)) for n, r in [hit]]
                rule, verdict = max(found)[2] if found else (None, None)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_Open(key))
                stack[-1].add(path, (rule, verdict))
            rules.append(rule)
            verdicts.append(verdict)
        out = pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("host"), batch.column("path"), pa.array(rules, pa.string()),
             pa.array(verdicts, pa.string())], ["row", "host", "path", "rule", "verdict"])
        yield out.filter(pa.array(urls))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Each row of ``pages`` with its url's ``host`` and ``path``, the ``rule`` that holds for it
    (host and path as one text) and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains where the url's path starts with the rule's; the longest rule holds. Without one,
    ``rule`` is NULL and the verdict is ``otherwise``. Columns of ``pages`` with the names of the
    results are replaced. All columns travel with the url: select the needed ones first.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.drop("host", "path", "rule", "verdict")
    text = F.col("_url")
    urls = pages.select(F.struct("*").alias("row"), F.col(url).alias("_url")).select(
        "row", url_host(text).alias("host"), url_path(text).alias("path"), F.lit(True).alias("is_url"),
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    given = rules.where(F.col("host").isNotNull()).select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        F.lit(False).alias("is_url"), F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict")
    given = given.withColumns({"row": F.lit(None).cast(urls.schema["row"].dataType)})
    rows = urls.unionByName(given).withColumn("key", _key(F.col("host")))
    # The path and the row itself split a host that holds many urls. Written, so the cuts stay.
    dealt = cut_lineage(rows.repartitionByRange(parts, "key", "is_url", "path", F.xxhash64("row"))
                        .withColumn("part", F.spark_partition_id()))
    starts = dealt.groupBy("part").agg(F.min("key").alias("first"))
    still_open = (starts.select("part", F.explode(_parents(F.col("first"))).alias("key"))
                  .join(given.withColumn("key", _key(F.col("host"))), "key"))
    swept = (dealt.unionByName(still_open).repartition(parts, "part").sortWithinPartitions("part", "key", "is_url"))
    schema = urls.select("row", "host", "path", "rule", "verdict").schema
    return swept.mapInArrow(_sweep, schema).select(
        "row.*", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
