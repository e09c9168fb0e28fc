"""Toxicity scores: the grammar on small clauses, and accuracy on labels held out."""

import os

import pytest

from pitwall.llm import jobs
from pitwall.llm.toxicity import drop_toxic, learn_lexicon, lexicon, score_toxicity

SCHEMA = "doc_id long, text string, score string"
# Made up for the test: two mild words stand for insults.
KNOWN = lexicon({b"turnip": 1.0, b"noodl": 1.0})


def scores(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = score_toxicity(spark.createDataFrame(rows, SCHEMA).coalesce(1), KNOWN).collect()
    return [r.score for r in sorted(found, key=lambda r: r.doc_id)]


def test_clauses_weigh_by_negation_report_and_target(spark):
    plain, aimed, denied, reported, far, two, threat, idle, clean, none, empty = scores(spark, [
        "a turnip", "you noodles", "not a turnip", "she wrote turnip", "not now. Turnip!",
        "turnip, noodle", "will hurt you", "will hurt the lawn", "a pleasant day", None, ""])
    assert reported < plain < aimed < 0.7 < two
    assert denied < plain == far
    assert 0 < threat < plain and idle == clean == none == empty == 0


def test_rejected_rows_go_and_others_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "turnip turnip", "a"), (2, "fine", "b"), (2, "fine", "b"),
                                  (3, None, None)], SCHEMA)
    kept = drop_toxic(docs, KNOWN)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [(2, "fine", "b"), (2, "fine", "b"), (3, None, None)]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], SCHEMA)
    known = learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert b"idiot" in known.words and score_toxicity(docs, known).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_labels(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    labels = spark.read.parquet(f"{path}/labels.parquet")
    found = jobs.score_documents(spark, path).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in found if r.toxic == 1]
    right = sum(r.predicted for r in toxic)
    wrong = sum(r.predicted for r in found) - right
    # A few texts are labelled toxic although they hold no insult.
    assert toxic and right >= 0.85 * len(toxic) and wrong <= 0.01 * len(found)
