"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir) and returns the
documents it keeps, with all their columns; the last returns the sequences. ``run``
writes every step's result as Parquet in the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.language import UNKNOWN, fit, identify
from plantlake.llm.mixing import mixed_documents
from plantlake.llm.near_dedup import near_duplicates
from plantlake.llm.packing import pack_documents
from plantlake.llm.substring_dedup import remove_repeated_passages
from plantlake.session import stored
from plantlake.sources.sites import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognized; null texts and texts without letters go.

    The model learns from the documents that carry a language label.
    """
    found = docs.withColumn("__language", identify("text", fit(docs)))
    return found.where(F.col("__language.language") != UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Different texts under one id are documents of their own, and a null id counts as the
    largest; of equal rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", key).join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document has; emptied ones go."""
    cut = remove_repeated_passages(docs, window=50, result="__kept")
    text = F.when(F.col("__kept.n_removed") > 0, F.col("__kept.text")).otherwise(F.col("text"))
    emptied = (F.col("__kept.n_removed") > 0) & (F.col("__kept.n_removed") == F.col("__kept.n_words"))
    size = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return cut.where(~emptied).withColumn("text", text).withColumns(size).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix of all sources to their target weights, repeats included."""
    return mixed_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
