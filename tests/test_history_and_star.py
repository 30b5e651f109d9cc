"""Monthly totals from a stream, exact medians of hot groups, and the star schema's rows."""

from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from plantlake.functions.dates import month_key
from plantlake.functions.rules import categorize_keywords
from plantlake.jobs.production import prepare_production
from plantlake.jobs.records import apply_change_feed
from plantlake.jobs.streams import stream_monthly_totals
from plantlake.operators.enrich import FISH_PROCESSING_RULES as RULES
from plantlake.operators.reporting import exact_group_median
from plantlake.plans.star import joined_star, publish_star


def test_streamed_totals_equal_those_of_the_merged_records(spark, sf0001):
    category = categorize_keywords(F.col("producto"), RULES.categories, RULES.default_category)
    merged = apply_change_feed(spark, sf0001).groupBy(
        "origen_datos", month_key(F.col("fechaproduccion")).alias("periodo"), category.alias("producto_categoria")
    ).agg(F.count("*").alias("n"), F.sum("kilos_netos").cast("decimal(23,3)").alias("kilos"))
    assert Counter(map(tuple, stream_monthly_totals(spark, sf0001).collect())) == Counter(map(tuple, merged.collect()))


def test_median_of_a_group_with_nearly_all_rows(spark):
    for n in (2000, 2001):
        values = [(i * 7919) % 50_000 - 500 for i in range(n)]
        rows = spark.createDataFrame([("hot", v) for v in values] + [("small", 3), ("small", 4), (None, 5)], "k string, v int")
        found = {row["k"]: row["mediana"] for row in exact_group_median(rows, ["k"], "v").collect()}
        assert found == {"hot": median(values), "small": 3.5, None: 5}


def test_joined_star_is_gold(spark, sf0001, tmp):
    gold = prepare_production(spark, sf0001)
    publish_star(gold, f"{tmp}/bi")
    back = joined_star(spark, f"{tmp}/bi").select(*gold.columns)
    assert back.exceptAll(gold).isEmpty() and gold.exceptAll(back).isEmpty()
