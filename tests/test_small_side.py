"""Checked broadcast of per-group tables: hinted under the row bound, a plain
join above it, and the same join result either way."""

from riskframe.operators.cumulative import small_side


def _hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_hint_only_under_the_bound_and_same_rows(spark):
    groups = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, None)], "g int, edge double")
    rows = spark.createDataFrame([(i % 4, float(i)) for i in range(40)], "g int, v double")
    under = small_side(groups, max_rows=3)
    over = small_side(groups, max_rows=2)
    assert _hinted(under)
    assert not _hinted(over)
    a = sorted(rows.join(under, "g").collect())
    b = sorted(rows.join(over, "g").collect())
    assert a == b and len(a) == 30
