"""The corpus pipeline on small, made-up documents."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark):
    clean = " ".join(f"word{i} text" for i in range(100))
    # The credential is made up for the test.
    rows = [
        (1, clean, "en", len(clean), "a"), (2, clean, "en", len(clean), "b"), (3, "another clean text of some words", "en", 32, "c"),
        (4, "12 34", "en", 5, "d"), (5, None, None, None, "e"), (6, 'so token = "abcdefghijklmnop" it is', "en", 35, "f"),
        (None, "a text without a number", None, 23, "g"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, kept string")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    got = {r.doc_id: r for r in docs.collect()}
    assert set(got) == {1, 3, 6, None}
    assert got[1].text == clean and got[3].kept == "c"
    assert got[6].text == 'so [SECRET]" it is' and got[6].n_chars == len(got[6].text)


def test_secrets_go_without_doc_id(spark):
    # The credential is made up for the test.
    rows = [(None, 'so token = "abcdefghijklmnop" it is'), (None, "a clean text"), (None, None), (1, "a clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in corpus_pipeline.without_secrets(spark, docs, "").collect()}
    assert got == {(None, 'so [SECRET]" it is'), *rows[1:]}


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "a clean text", None), (2, "漢字", None), (3, "12 34", None), (4, None, None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.recognised_languages(spark, docs, "").collect()} == {1, 2, None}


def test_cut_texts_keep_their_lines_and_columns_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    code = "def f(x):\n    return x\n\n"
    rows = [(1, passage, 1, "a", 5, 7), (2, f"{code}{passage}\n\tend  of it", 2, "b", 6, 8), (3, f"start  {passage} \n{code}", 3, "c", 7, 9), (4, passage, 4, "d", 8, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, change__ long, place__ string, doc long, text_hash long")
    got = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert {i: r.text for i, r in got.items()} == {1: passage, 2: f"{code}end  of it", 3: f"start \n{code}"}
    assert all(tuple(got[i])[2:] == rows[i - 1][2:] for i in got)
    # The credential is made up for the test.
    secret = spark.createDataFrame([(1, 'a\ntoken = "abcdefghijklmnop"', 1, "a", 5, 7), *rows[1:]], docs.schema)
    assert {tuple(r)[2:] for r in corpus_pipeline.without_secrets(spark, secret, "").collect()} == {r[2:] for r in rows}
    assert {tuple(r)[2:] for r in corpus_pipeline.first_of_near_duplicates(spark, secret, "").collect()} == {r[2:] for r in rows[:2]}


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
