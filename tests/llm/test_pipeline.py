"""The corpus pipeline over small tables made up for the tests."""

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCUMENTS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_empty_tables_give_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []


def test_copies_go_and_other_texts_are_encoded(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "blue", "green")]
    docs = [(i, text, "en", source, len(text)) for i, (text, source) in enumerate(
        [(texts[0], "a"), (texts[0].upper(), "b"), (texts[1], "b"), (texts[1] + " end", "c"), (texts[2], "a")])]
    found = run(spark, tmp_path, docs, [])
    assert all(r["restored"] and r["n_pieces"] > 0 for r in found)
    assert {r["doc_id"] for r in found} <= {1, 2, 4} and len({r["doc_id"] for r in found}) > 1
