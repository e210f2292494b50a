"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All but the last return documents with their columns; the last
returns the pieces of documents with their place in the training sequences. ``tables_dir`` holds the
tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.llm.decontaminate import benchmark_hits, contaminated, words_hit
from zipcontours.llm.pairwise_quality import learn_quality, quality_scored
from zipcontours.llm.quality_rules import apply_quality_rules
from zipcontours.llm.queries import packed_pieces
from zipcontours.llm.simhash import near_duplicates
from zipcontours.session import cut_lineage


def _carried(docs: DataFrame, *columns: str) -> DataFrame:
    """``text``, further ``columns``, and all but the text as ``document``, which no computed column can replace."""
    return docs.select("text", *columns, F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from carried rows."""
    return rows.select(*[F.col(c if c == "text" else f"document.`{c}`") for c in docs.columns])


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = apply_quality_rules(_carried(docs, "doc_id", "lang"), labels, keep=["text", "document"])
    return _restored(judged.where("kept"), docs)


def pass_quality_score(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones.

    It learns from the labelled documents of the whole table, since earlier stages leave few bad ones.
    """
    model = learn_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _restored(quality_scored(_carried(docs), model).where("predicted = 1"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and of rows with equal ids
    or none the first. Ids may be missing or repeated, so rows are told apart by a number of their own."""
    rows = cut_lineage(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")))
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row")
    groups = near_duplicates(rows.select(order.alias("doc_id"), F.col("document.text").alias("text")), shingle=3, max_bits=3)
    first = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark items don't cover to a relevant part."""
    found = benchmark_hits(_carried(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _restored(found.where(~contaminated(F.col("n_words"), words_hit(F.col("hits")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_score),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
