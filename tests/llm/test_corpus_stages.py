import corpus_pipeline


def test_texts_with_letters_pass_without_known_languages(spark):
    rows = [(1, "some text", None), (2, "12 %", None), (3, None, None), (4, "\u00e9", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_near_copies_without_or_with_repeated_ids(spark):
    text, other = "one two three four five six seven", "a text of its own that nothing else is like"
    rows = [(None, text), (None, other), (None, None), (1, text), (1, text), (1, other + " at all"), (2, text), (3, "alone here"), (4, None), (4, None)]
    docs = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, text), (None, other), (None, None), (1, text), (1, other + " at all"), (3, "alone here"), (4, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
