"""Stages of the corpus pipeline on small built rows.  All texts are made up for
the tests."""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_documents_without_own_ids(spark):
    texts = ["the river runs past old stone houses", "bread is baked early in the morning", "seven clouds over a green field"]
    other = "a window opens towards the quiet garden"
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[2]), (5, other), (7, other), (None, other)]
    docs = spark.createDataFrame([(i, t, None, "web", len(t)) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, other)])
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(kept, DOCS), "").collect()
    assert {r.text for r in mixed} == {*texts, other} and len(mixed) == 6
