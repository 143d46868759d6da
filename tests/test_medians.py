import random
import statistics

from riskframe.operators import prep


def test_medians_are_exact_and_leave_nothing_in_memory(spark):
    draw = random.Random(8)
    rows = [(draw.choice([None, float("nan"), draw.gauss(0, 9)]), draw.choice([36, 60]), None, float(i) if i < 4 else None) for i in range(3_001)]
    df = spark.createDataFrame(rows, "a double, b int, c double, d double").repartition(5)
    kept = spark._jsc.getPersistentRDDs().size()
    want = {name: statistics.median(v for v in column if v is not None and v == v) for name, column in zip("abd", [[r[i] for r in rows] for i in (0, 1, 3)])}
    for accuracy in (10_000, 100):  # all values ranked, and only those near the median
        assert {r.feature: r.fill for r in prep.fit_medians(df, list("abcd"), accuracy).collect()} == want
    assert spark._jsc.getPersistentRDDs().size() == kept
