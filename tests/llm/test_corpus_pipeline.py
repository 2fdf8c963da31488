import corpus_pipeline
from tests.llm.texts import DOCS_SCHEMA, prose


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCS_SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_near_duplicates_keep_every_group_whatever_the_ids(spark):
    texts = [prose(200, seed) for seed in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3])]
    rows += [(None, texts[4]), (9, texts[4]), (8, texts[4]), (3, None), (4, "")]
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (3, None)]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")) == sorted(want, key=repr)


def test_only_documents_with_benchmark_passages_go_whatever_the_ids(spark, tmp_path):
    item = prose(12, 50)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, prose(60, 51)), (5, prose(60, 52)), (None, None)]
    rows = [*clean, (None, prose(20, 53) + " " + item), (5, item)]
    assert kept(corpus_pipeline.drop_benchmark_documents(spark, frame(spark, rows), str(tmp_path))) == sorted(clean, key=repr)


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    good, poor = "river stone light quiet garden moon".split(), "buy win click".split()
    texts = [prose(80, i, good) if i % 2 else prose(80, i, poor) for i in range(160)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, prose(90, 500, good)), (161, None), (162, ""), (163, texts[1]), (1, texts[1])]
    mail = "someone@mail.example.org"  # made up
    rows += [(164, prose(90, 501, good) + " " + mail), (165, prose(40, 502, good) + " " + prose(12, 50)), (166, prose(200_000, 503, good))]
    docs = frame(spark, rows).selectExpr("*", "1 AS quality", "2 AS row", "3 AS original")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", prose(12, 50))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = stages["quality classifier"](spark, docs, str(tmp_path))
    assert left.columns == docs.columns and {1, 163, 164, 166, None} <= {r.doc_id for r in left.collect()}
    assert not {i for i in range(0, 160, 2)} & {r.doc_id for r in left.collect()}
    redacted = stages["personal data"](spark, docs, str(tmp_path))
    by_id = {r.doc_id: r for r in redacted.collect()}
    assert redacted.columns == docs.columns and by_id[161].text is None and by_id[164].text.endswith(" <EMAIL>")
    assert by_id[164].n_chars == len(by_id[164].text) and by_id[3].text == texts[3]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    ids = [r.doc_id for r in mixed.collect()]
    assert len(ids) == len(set(ids)) and {3, 164, 166, None} <= set(ids) and 165 not in ids
