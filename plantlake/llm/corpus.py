"""Jobs over the corpus tables of a data folder: ``job(spark, data_dir) -> DataFrame``.

Each reads its whole table, applies one operator with production settings and returns
one row per input row (or per piece, or per query and neighbour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.llm import (
    host_rules,
    language,
    main_text,
    mixing,
    near_dedup,
    nearest,
    packing,
    prefix_trie,
    spelling,
    substring_dedup,
    toxicity,
    vector_dedup,
    web_archive,
)
from plantlake.sources.sites import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.group_near_duplicates(_table(spark, data_dir, "documents"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of earlier documents."""
    return substring_dedup.deduplicate_passages(_table(spark, data_dir, "documents"))


def mix_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources to target weights takes."""
    return mixing.mix_to_targets(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_sequences(_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def judge_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether its host's record lets it stay."""
    return host_rules.judge_by_host(_table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    return nearest.search_embeddings(_table(spark, data_dir, "embeddings"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return main_text.extract_pages(_table(spark, data_dir, "pages"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the records of all web pages say after writing them to archives."""
    return web_archive.archive_pages(_table(spark, data_dir, "pages"))


def share_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree of the beginnings that conversations share, with what sharing saves."""
    return prefix_trie.share_prefixes(_table(spark, data_dir, "conversations"))


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings of one label that are nearly the same."""
    return vector_dedup.link_near_vectors(_table(spark, data_dir, "embeddings"))


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent form of every word of the documents."""
    return spelling.spelling_variants(_table(spark, data_dir, "documents"))
