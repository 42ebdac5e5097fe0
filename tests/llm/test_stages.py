"""Pipeline stages on null and repeated ids and clashing column names. All texts are made up for the tests."""

import random

import corpus_pipeline as P
from blockframe.llm import lines

WORDS = [f"word{i}" for i in range(500)]


def _docs(spark):
    rng = random.Random(4)
    own = [" ".join(rng.choices(WORDS, k=80)) for _ in range(9)]
    rows = [(i, f"{own[i]}\nshared notice", f"s{i}", 7, "x", 3) for i in range(8)]
    rows += [(20, own[0] + "\nshared notice", "s1", 7, None, None), (20, own[0] + "\nshared notice", "s1", 7, None, None),
             (None, own[8], None, None, None, None), (30, None, None, None, None, None), (31, "", "s1", 0, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, _d string, lines_removed int")


def test_shared_lines_go_and_rows_stay(spark):
    docs = _docs(spark)
    kept = P.drop_shared_lines(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    rows = {r.doc_id: r for r in kept.collect()}
    assert "shared notice" in rows[0].text and all("shared notice" not in rows[i].text for i in range(1, 8))
    assert rows[30].text is None and rows[31].text == "" and rows[3].n_chars == len(rows[3].text) and rows[3]._d == "x"
    assert lines.remove_boilerplate(docs).columns == docs.columns


def test_one_near_duplicate_stays(spark):
    docs = _docs(spark)
    kept = P.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    # 20, listed twice, copies 0; the null text and the empty one are alike
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 1, 2, 3, 30, 4, 5, 6, 7, None]
