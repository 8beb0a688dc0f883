"""Stages of the corpus pipeline on odd rows."""

import tempfile

import corpus_pipeline

ODD = "doc_id long, text string, lang string, source string, near_row int, row string, fp string, doc string"


def odd_documents(spark):
    # Made-up texts; the address is no real one.
    text = "A plain sentence about the weather, written for this test. " * 4
    rows = [(1, text, "en", "a"), (2, text, "en", "a"), (3, "Mail jane@example.com today, please, or tomorrow.", "en", None), (4, None, None, "b"), (5, "", "de", "b"),
            (None, text + "Another end.", None, None), (3, "Mail jane@example.com today, please, or tomorrow.", "en", None)]
    return spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], ODD)


def test_every_stage_takes_odd_rows_and_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 1), (3, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert stage(spark, docs.limit(0), folder).count() == 0
        if name != "packing":
            assert out.columns == docs.columns
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()
    # Both copies, the repeated row, and a null beside an empty text leave one row each.
    assert sorted((r.doc_id for r in kept), key=str) == [1, 3, 4, None]
    clean = corpus_pipeline.replace_personal_data(spark, docs, folder).where("doc_id = 3").first()
    assert "jane" not in clean.text and clean.near_row == 1
