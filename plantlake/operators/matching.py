"""Finding the most similar description in a reference table, through an index of the
three-character sequences that descriptions are made of."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trigrams(text: Column) -> Column:
    """Distinct three-character sequences of a text, without accents, case and extra white
    space, and with one space at both ends. NULL stays NULL."""

    # Spark has no function that decomposes accented letters
    def split(texts: pd.Series) -> pd.Series:
        def of(text):
            if text is None:
                return None
            plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
            plain = f" {' '.join(plain.lower().split())} "
            return list({plain[k : k + 3] for k in range(len(plain) - 2)})

        return texts.map(of)

    return F.pandas_udf(split, "array<string>")(text)


def most_similar(texts: DataFrame, text_col: str, reference: DataFrame, reference_col: str, id_col: str) -> DataFrame:
    """Each distinct text of ``texts`` with its best matches in ``reference``.

    Similarity is the number of three-character sequences found in both texts, divided by
    the number found in either. Returns the text, ``similitud`` (the highest similarity)
    and ``codigos`` (the ids of all reference rows that reach it, ascending). A NULL text,
    or one that shares nothing with any reference, has similarity 0 and no ids.
    """
    asked = texts.select(F.col(text_col).alias("_text")).distinct()
    split = asked.where("_text is not null").withColumn("_grams", trigrams(F.col("_text")))
    known = reference.select(F.col(id_col).alias("_id"), trigrams(F.col(reference_col)).alias("_grams")).where("_grams is not null")
    index = (
        known.select("_id", F.size("_grams").alias("_known"), F.explode("_grams").alias("_gram"))
        .groupBy("_gram")
        .agg(F.collect_list(F.struct("_id", "_known")).alias("_places"))
    )
    met = (
        split.select("_text", F.size("_grams").alias("_asked"), F.explode("_grams").alias("_gram"))
        .join(index, "_gram")
        .select("_text", "_asked", F.explode("_places").alias("_place"))
        .groupBy("_text", "_asked", "_place")
        .agg(F.count(F.lit(1)).alias("_both"))
    )
    share = F.col("_both") / (F.col("_asked") + F.col("_place._known") - F.col("_both"))
    per_share = met.groupBy("_text", share.alias("_share")).agg(F.array_sort(F.collect_list("_place._id")).alias("_ids"))
    best = per_share.groupBy("_text").agg(F.max("_share").alias("_share"), F.max_by("_ids", "_share").alias("_ids"))
    return asked.join(best, "_text", "left").select(
        F.col("_text").alias(text_col),
        F.coalesce("_share", F.lit(0.0)).alias("similitud"),
        F.coalesce("_ids", F.array().cast(f"array<{reference.schema[id_col].dataType.simpleString()}>")).alias("codigos"),
    )
