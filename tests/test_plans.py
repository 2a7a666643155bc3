"""Plan shape: no row-at-a-time Python, no Cartesian products, filters reach the scan."""

import pytest

from textsignal.plans import forum, headlines, market, ml


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        headlines.lexicon_predict,
        headlines.jaccard_nearest,
        headlines.jaccard_first_tie,
        forum.thread_filter,
        forum.bloom_thread_filter,
        forum.topic_daily_mentions,
        market.price_changes,
        ml.count_vectors,
    ],
)
def test_no_python_rows_or_cartesian_products(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, data_root):
    df = forum.keyword_filter(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_c0:bigint,id:string,title:string>" in plan
