import corpus_pipeline
from panelwright.llm.storage import stored
from tests.llm.samples import frame

COLUMNS = corpus_pipeline.COLUMNS


def test_stages_on_odd_documents(spark, tmp_path):
    for name, rows in (("odd", None), ("empty", [])):
        folder = str(tmp_path / name)
        frame(spark, rows).select(COLUMNS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(8, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == COLUMNS
        assert corpus_pipeline.run(spark, folder).columns[0] == "doc_id"


def test_sequences_follow_the_curriculum(spark):
    """Documents made up for the test: the first source grows towards the end of training, the third one fades."""
    rows = [(i, f"{i} " + "word " * (500 + i % 50), "en", f"s{i % 3}", None) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").toPandas()
    assert packed["n_words"].sum() == sum(len(r.text.split()) for r in mixed.select("text").collect())
    when = packed["bin_id"].rank(method="dense", pct=True).groupby(packed["doc_id"] % 3).mean()
    assert when[0] > 0.53 and when[2] < 0.47
