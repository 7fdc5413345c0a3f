"""Corpus jobs of ``(spark, data_dir)`` over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.benchmark_overlap import find_benchmark_passages, overlap_report
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.quality_model import fit_quality, score_quality
from tallyspark.llm.repeated_passages import earlier_passages
from tallyspark.llm.repetition import repetition_rules
from tallyspark.llm.samples import held_out
from tallyspark.llm.sharding import shard_documents
from tallyspark.llm.token_files import read_token_files, token_index, write_token_files
from tallyspark.llm.token_ids import tokenizer_file
from tallyspark.llm.toxicity import fit_toxicity, toxic_passages
from tallyspark.llm.url_trust import UrlRule, judge_urls
from tallyspark.llm.whitening import whiten_embeddings
from tallyspark.session import configure, staging_dir

URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, at 85 per cent of shared shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85)


def token_index_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into addressable files and list where each one lies."""
    path = staging_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return token_index(read_token_files(spark, path))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rules for its url, else by its host's standing."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a reader would call a document good."""
    docs = _table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition inside each document, and whether it passes the rules on it."""
    return repetition_rules(_table(spark, data_dir, "documents"))


def earlier_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of earlier ones, and a digest of the rest."""
    found = earlier_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    documents, benchmark = (_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return overlap_report(find_benchmark_passages(documents, benchmark))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic, with its toxic passages."""
    docs = _table(spark, data_dir, "documents")
    scored = toxic_passages(docs, fit_toxicity(docs, _table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 24 shards of near equal size."""
    sharded = shard_documents(_table(spark, data_dir, "documents"), shards=24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 16 leading components, whitened."""
    return whiten_embeddings(_table(spark, data_dir, "embeddings"), components=16)
