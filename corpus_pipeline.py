"""Turn raw documents into packed training sequences.

The stages run in order: documents without a recognised language go, one
document of each near-duplicate group stays, documents that repeat benchmark
passages go, secrets are masked, and what remains is packed. All stages but the
last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.decontamination import find_passages
from churnwise.llm.language_id import UNDETERMINED, has_letter, learned_models, predict_language
from churnwise.llm.packing import TOKENIZER, pack_documents
from churnwise.llm.secret_scan import mask_secrets
from churnwise.llm.simhash import near_duplicate_groups
from churnwise.llm.tokens import read_tokenizer
from churnwise.session import work_dir


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages learned from the labelled ones; null texts and texts without letters go.

    Fails if there are texts but no language can be learned, as all of them would go.
    """
    models = learned_models(docs)
    if not models.languages and not docs.where(has_letter(F.col("text"))).isEmpty():
        raise ValueError("no language can be learned: no document outside the held-out fold has a key, a label and a text")
    found = predict_language(spark, models, F.col("text"))
    return docs.where(found["lang_pred"] != UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows are told apart by id and content, so of exact repeats one stays, and
    rows that share an id, or have none, are still judged one by one.
    """
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", F.struct("doc.doc_id", F.xxhash64("doc")))
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "doc.text"))
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(chosen, "key", "left_semi").withColumn("place", place).where("place = 1").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark; a short item counts only where it makes up most of the document."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    leaks = find_passages(rows, spark.read.parquet(f"{root}/benchmark.parquet"))
    return leaks.where(~F.col("leaks.leaked")).select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with each secret replaced by its kind and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, read_tokenizer(TOKENIZER))


STAGES = [
    ("language", keep_recognised_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; each starts from the written rows of the one before."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
