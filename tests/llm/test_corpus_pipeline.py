"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: two rows with one id and different texts, a copy under that id, and rows without an id.
    rng = random.Random(5)
    words = "river stone garden winter letter window market summer bridge candle forest silver".split()
    texts = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (None, texts[2])]
    rows += [(3, texts[5]), (None, "12 34")]
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3).cache()


def pairs(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_each_row_has_its_own_verdict(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    readable = pairs(docs.where("text <> '12 34'"))
    assert pairs(corpus_pipeline.known_language(spark, docs, str(tmp_path))) == readable
    assert pairs(corpus_pipeline.good_quality(spark, docs, str(tmp_path))) == readable


def test_one_row_of_each_group(spark, docs):
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    copies = docs.where("doc_id IS NULL").join(docs.where("doc_id = 2").select("text"), "text").select(docs.columns)
    assert pairs(got) == pairs(docs.distinct().exceptAll(copies))


def test_rows_are_chosen_without_shuffling_texts(spark):
    # Made-up texts: each occurs twice, and every row has its own id.
    docs = spark.range(0, 40_000, 1, 3).selectExpr("id AS doc_id", "concat('text ', id % 20000, ' of the test') AS text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the list of rows were long
    try:
        got = corpus_pipeline.one_of_each_group(spark, docs, "")
        assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in got.select("doc_id").collect()) == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_passages_are_cut_row_by_row(spark, docs):
    got = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns and got.count() == docs.count()


def test_columns_with_clashing_names(spark, docs):
    odd = docs.withColumns({"row": F.col("text"), "others": F.lit(1), "key": F.lit("k")})
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group, corpus_pipeline.without_repeated_passages):
        got = stage(spark, odd, "")
        assert got.columns == odd.columns and got.where("row IS NULL OR others <> 1 OR key <> 'k'").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_in_turn(spark, docs, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert packed.where("offset + length > 2048").count() == 0 and packed.select("doc_id").distinct().count() == 4
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
