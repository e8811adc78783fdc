"""Near-duplicate search on rows without a key and on repeated rows, made up for the tests."""

from __future__ import annotations

from playlog.llm import near_duplicates

BASE = [f"w{i}" for i in range(60)]


def _copy(*places):
    return " ".join("other" if i in places else w for i, w in enumerate(BASE))


def test_a_group_with_missing_keys_and_repeated_rows_keeps_one_row(spark):
    rows = [(None, _copy()), (None, _copy(0)), (7, _copy()), (5, _copy(59)), (5, _copy(59)), (9, _copy(0)), (9, _copy(0)),
            (None, "something else"), (3, None), (None, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, `a.b` string")
    got = near_duplicates.near_duplicates(docs).collect()
    group = [r for r in got if r.n_shingles > 10]
    assert len(got) == len(rows) and len(group) == 7
    assert {r.component_id for r in group} == {5} and [r.doc_id for r in group if r.kept] == [5]
    assert sum(r.kept for r in got) == 4
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (0, "something else"), (3, ""), (5, _copy(59))]
