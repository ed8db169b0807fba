"""Pipeline from raw documents to token ids, in stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
it learns from or compares with, and returns the documents that stay. The
result is written as Parquet and read again as the next stage's documents.

Rows may lack an id or a text, repeat, or tie. A NULL or empty text fails the
first stage. Of equal rows one stays in the stage for near-duplicates, where a
tie goes to the lowest id. Other columns come along under any name. An empty
table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm import bpe, decontaminate, line_dedup, quality_rules, shingle_join
from prospecta.llm.vocabulary import tokenizer_json
from prospecta.session import run_dir


def _only(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose content key is (or isn't) in ``keys``."""
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(keys.select(F.col("row_key").alias("_row_key")), "_row_key", how).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from the labels."""
    rules = quality_rules.fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.apply_rules(docs, rules).where("not _base_failed and _broken is null").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds. One that has no word
    left goes; ``n_chars``, where there is one, is counted again."""
    left = line_dedup.drop_repeated_lines(docs).where((F.col("_n_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        count = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("_n_dropped") > 0, count).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the lowest id."""
    groups = shingle_join.near_duplicate_groups(docs)
    return _only(docs.dropDuplicates(["doc_id", "text"]), groups.where("is_first"), "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _only(docs, hits.where("n_hit > 0"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, token ids of each document (binary, 4 bytes an id), their
    number, and the text that they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_json()).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
