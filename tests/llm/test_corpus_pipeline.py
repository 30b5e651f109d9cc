"""The whole pipeline over the sample documents."""

import corpus_pipeline
from plantlake.session import stored


def test_stages(spark, sf0001):
    docs = first = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf0001), name)
        counts.append(docs.count())
        assert name == "packing" or docs.columns == first.columns
    assert counts[1] == counts[0] and counts[2] < counts[1] and counts[3] <= counts[2]
    assert docs.where("length & (length - 1) <> 0").count() == 0


def test_no_documents(spark, sf0001, tmp):
    spark.read.parquet(f"{sf0001}/documents.parquet").where("false").write.parquet(f"{tmp}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp).count() == 0


def test_odd_rows_pass_the_filtering_stages(spark):
    """Null ids, one id for several texts, repeated rows, empty texts and a column named like an inner one."""
    texts = ["the river runs under the old stone bridge", "a market opens in the winter morning light", "bread and paper are sold near the harbour"]
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (9, texts[2]), (7, texts[0]), (3, None), (4, ""), (5, "12 34"), (None, "small words in a short text")]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], "doc_id bigint, text string, lang string, source string, fingerprint string")

    def kept(stage, docs):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        return sorted((row["doc_id"] or 0, row["text"] or "") for row in found.collect())

    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept(corpus_pipeline.keep_known_languages, docs) == sorted((i or 0, t) for i, t in rows if t and t[0].isalpha())
    expected = sorted([(0, "small words in a short text"), (7, texts[0]), (7, texts[1]), (9, texts[2])])
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, known) == expected
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, docs.limit(0)) == []
