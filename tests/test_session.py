"""Tables that a block of work stores and removes again."""

import os

from vitalis.session import discard, intermediate_tables, stored


def _folder(df):
    return os.path.dirname(df.inputFiles()[0])


def test_only_kept_results_outlive_their_block(spark):
    outside = stored(spark.range(2), "outside")
    with intermediate_tables(spark) as keep_outer:
        step = stored(outside.selectExpr("id + 1 AS id"), "step")
        with intermediate_tables(spark) as keep:
            inner = stored(step.selectExpr("id * 2 AS id"), "inner")
            gone = _folder(inner), _folder(step)
            result = keep(inner.where("id > 2"), "result")
        assert [r.id for r in result.collect()] == [4]
        final = keep_outer(result.union(step), "final")
        gone += (_folder(result),)
    assert sorted(r.id for r in final.collect()) == [1, 2, 4]
    assert [r.id for r in outside.orderBy("id").collect()] == [0, 1]
    assert not any(os.path.exists(path.removeprefix("file:")) for path in gone)


def test_a_discarded_table_is_gone_at_once(spark):
    with intermediate_tables(spark) as keep:
        first = stored(spark.range(3), "first")
        second = keep(first.selectExpr("id + 1 AS id"), "second")
        folder = _folder(first)
        discard(first)
        assert not os.path.exists(folder.removeprefix("file:"))
    assert second.count() == 3
