"""The operators applied to the tables of one folder: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each function takes (spark, tables_dir), works on whole tables and returns one row per document or page
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.llm.decontaminate import benchmark_hits, contaminated, words_hit
from zipcontours.llm.language import language_of, learn_languages
from zipcontours.llm.lattice_lm import text_scores
from zipcontours.llm.licences import find_licences, learn_licences
from zipcontours.llm.packing import document_pieces, pack
from zipcontours.llm.pairwise_quality import learn_quality, quality_scored
from zipcontours.llm.quality_rules import COUNTS, apply_quality_rules
from zipcontours.llm.simhash import near_duplicates
from zipcontours.llm.token_counts import length_histogram
from zipcontours.llm.token_files import read_token_files, write_token_files
from zipcontours.llm.tokens import token_ids, tokenizer_path
from zipcontours.llm.url_rules import judge_urls
from zipcontours.session import work_dir

#: host, path, verdict
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SEQUENCE_TOKENS = 1024
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column) -> Column:
    """One of five parts that documents fall into by their id, for holding some out of a fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones outside part 0."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.where(fold(F.col("doc_id")) != 0))
    return quality_scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    judged = apply_quality_rules(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of SEQUENCE_TOKENS tokens: one row per piece."""
    return packed_pieces(_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = document_pieces(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, SEQUENCE_TOKENS).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents: one row per notice."""
    docs = _table(spark, tables_dir, "documents")
    return find_licences(docs, learn_licences(docs))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from those outside part 1."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (fold(F.col("doc_id")) != 1).alias("learn"))
    return text_scores(docs, "learn", tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and describe each document as read back."""
    path = work_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def check_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how much of it they cover."""
    found = benchmark_hits(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    # Named first, so that the search runs once a document.
    found = found.select("doc_id", "n_words", words_hit(F.col("hits")).alias("n_hit"), items.alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals for every context limit: one row per encoded length."""
    ids = _table(spark, tables_dir, "documents").select(
        token_ids(F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("ids"))
    return length_histogram(ids, F.length("ids") / 4)


def tell_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = learn_languages(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), languages).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
