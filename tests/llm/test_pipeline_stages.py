"""Stages of the corpus pipeline on made-up documents with missing labels, and missing or repeated ids."""

import corpus_pipeline
from tests.llm.samples import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_unlabelled_documents_stay(spark):
    rows = [(i, prose(i), None) for i in range(5)] + [(None, prose(9), None), (3, prose(3), None), (7, "12 34", None), (8, None, None), (9, "", None)]
    found = corpus_pipeline.name_languages(spark, table(spark, rows), "").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, t, None, "s", len(t))) for i, t, _ in rows[:7])


def test_missing_languages_are_filled(spark):
    rows = [(i, prose(i, lang), lang) for i in range(20) for lang in ("aa", "bb")] + [(None, prose(50, "bb"), None), (51, prose(51, "aa"), None), (52, "?", "aa")]
    found = {(r.doc_id, r.text): r.lang for r in corpus_pipeline.name_languages(spark, table(spark, rows), "").collect()}
    assert found == {(i, t): lang for i, t, lang in rows[:40]} | {(None, rows[40][1]): "bb", (51, rows[41][1]): "aa"}


def test_one_row_of_each_group_stays(spark):
    rows = [(4, prose(1), None), (2, prose(1), None), (2, prose(1), None), (None, prose(1), None), (None, prose(2), None),
            (None, prose(2), None), (2, prose(3), None), (5, prose(4), None)]
    found = corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), "").collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, [
        (2, prose(1)), (None, prose(2)), (2, prose(3)), (5, prose(4))]))


def test_empty_table_gives_no_rows(spark):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table(spark, []), "").count() == 0
