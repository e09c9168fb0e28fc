"""The corpus pipeline on made-up documents."""

import pytest

from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect(spark, tmp_path):
    # Everything here is invented for the test, the personal data too.
    words = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    item = words("q", 30)
    rows = [(1, words("a", 80), "x"), (2, words("a", 80) + " end", "x"), (3, f"{words('b', 50)} {item}", "x"),
            (4, "you idiot, you stupid moron", "x"), (5, "mail ann.lee@example.com now", "x"), (6, None, None),
            (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(4, 1), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "score"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert [sorted(k) for k in kept.values()] == [[1, 2, 3, 5, 6, 7], [1, 3, 5, 6, 7], [1, 5, 6, 7], [1, 5, 6, 7]]
    assert "ann.lee" not in kept["personal_data"][5] and kept["personal_data"][6] is None
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == {1, 5, 6, 7}


@pytest.mark.parametrize("position", range(len(STAGES)))
def test_stages_take_empty_tables(spark, tmp_path, position):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert STAGES[position][1](spark, docs, str(tmp_path)).collect() == []
