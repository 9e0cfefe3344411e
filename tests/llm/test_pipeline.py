"""The corpus pipeline stage by stage on the smallest sample."""

from pyspark.sql import functions as F

import corpus_pipeline
from recoverlake.llm.mixing import word_count
from recoverlake.session import stored


def test_each_stage_works_on_what_the_one_before_kept(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, kept = documents.columns, {}
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        docs = kept[name] = stored(stage(spark, docs, sf_small), name)
        if name != "pack":
            assert docs.columns == columns
    rows = {name: df.count() for name, df in kept.items()}
    assert 0.9 * documents.where("text is not null and text != ''").count() <= rows["language"] <= documents.count()
    lines = kept["lines"]
    assert lines.where("n_chars != length(text)").isEmpty() and lines.join(kept["language"], "doc_id", "left_anti").isEmpty()
    # every text that is left was there before, with some of its lines
    before = kept["language"].select("doc_id", F.split("text", "\n").alias("old"))
    assert lines.join(before, "doc_id").where(F.size(F.array_except(F.split("text", "\n"), "old")) > 0).isEmpty()
    distinct = kept["near_duplicates"]
    assert distinct.count() == distinct.select("doc_id").distinct().count() == distinct.select("text").distinct().count()
    assert kept["mix"].select("doc_id").distinct().join(distinct, "doc_id", "left_anti").isEmpty()
    words = [df.agg(F.sum(word_count(F.col("text")))).first()[0] for df in (distinct, kept["mix"])]
    assert abs(words[0] - words[1]) <= 0.03 * words[0]
    assert kept["pack"].select(F.explode("doc_ids").alias("doc_id")).join(kept["mix"], "doc_id", "left_anti").isEmpty()
    assert kept["pack"].where("used > length").isEmpty()
