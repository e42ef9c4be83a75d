"""The corpus pipeline end to end on the smallest documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from starlens.llm import near_duplicates

# Names that the operators use for columns of their own.
NAMES = ("of", "dropped", "mixed", "copies", "row", "cut", "starts", "ids", "keep", "kept", "node", "size", "class",
         "block", "grade", "part", "same", "component", "n_words", "n_removed", "target", "key", "exact", "n_tokens")


def test_stages_ignore_other_columns_and_take_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 300")
    wide = docs.select("*", *[F.lit(n).alias(n) for n in NAMES])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, wide, folder)
        assert out.count() == stage(spark, docs, folder).count() > 0, name
        if name != "encoding":
            assert set(out.columns) == set(wide.columns) and out.where("of <> 'of' or row <> 'row'").count() == 0
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_each_stage_removes_what_it_is_for(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    words = [f"w{i}" for i in range(90)]    # made-up texts: copies, a shared passage, nulls and empty ones
    texts = [" ".join(words), " ".join(words), "new start " + " ".join(words[:60]), None, "", None]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(r.doc_id for r in stages["near duplicates"](spark, docs, folder).collect()) == [0, 2, 3, 4, 5]
    cut = {r.doc_id: r.text for r in stages["repeated passages"](spark, docs, folder).collect()}
    assert cut == {0: texts[0], 2: "new start", 3: None, 4: "", 5: None}
    mixed = stages["source mix"](spark, docs, folder).collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    encoded = {r.doc_id: r for r in stages["encoding"](spark, docs, folder).collect()}
    assert len(encoded) == 6 and encoded[3].n_tokens == encoded[4].n_tokens == 0
    assert near_duplicates.near_duplicates(docs).where("not kept").count() == 1


def test_pipeline_encodes_what_its_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert out.where("not exact or n_tokens = 0").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
