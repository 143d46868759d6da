"""Status spells and borrower histories on rows made up here."""

import datetime as dt
import random

from riskframe.operators import history
from riskframe.plans.history import start_history, take_export

STATUSES = ["Current", " Current ", "Late (31-120 days)", "current", "", None, "Fully Paid"]


def exports():
    rng = random.Random(8)
    rows = [(f" {rng.randrange(40)}" if rng.random() < 0.95 else "no number", rng.choice(STATUSES), dt.date(2020, month, 1)) for month in range(1, 9) for _ in range(60)]
    return rows + rows[:20]


def plain_spells(rows):
    seen = {}
    for loan, status, date in rows:
        if loan.strip().isdigit() and (status or "").strip():
            by_date = seen.setdefault(int(loan), {})
            by_date[date] = max(by_date.get(date, ""), status.strip())
    out = set()
    for loan, by_date in seen.items():
        dates = sorted(by_date.items())
        changes = [(d, s) for i, (d, s) in enumerate(dates) if not i or dates[i - 1][1] != s]
        out |= {(loan, s, d, after[0], after[0] is None) for (d, s), after in zip(changes, [*changes[1:], (None, None)])}
    return out


def test_exports_one_by_one_equal_all_at_once(spark, tmp_path):
    schema = "id string, loan_status string, export_date date"
    rows = exports()
    start_history(spark.createDataFrame(rows, schema), str(tmp_path / "whole"))
    dates = sorted({r[2] for r in rows})
    start_history(spark.createDataFrame([r for r in rows if r[2] == dates[0]], schema), str(tmp_path / "parts"))
    for date in [*dates[1:], dates[-1]]:  # the last export comes twice
        take_export(spark.createDataFrame([r for r in rows if r[2] == date], schema), str(tmp_path / "parts"))
    for name in ("whole", "parts"):
        got = history.spells(spark.read.parquet(str(tmp_path / name))).collect()
        assert {tuple(r) for r in got} == plain_spells(rows) and len(got) == len(plain_spells(rows))


def test_borrower_history_equals_plain_loops(spark):
    rng = random.Random(9)
    month = lambda d: d.year * 12 + d.month
    rows = [(i, rng.choice([1, 1, 1, 2, 3, i]), 100.0 * rng.randrange(9), dt.date(2014 + rng.randrange(4), rng.randrange(1, 13), rng.randrange(1, 28)), rng.choice([0, 1, None])) for i in range(400)]
    table = spark.createDataFrame(rows, "loan_id long, member_id long, loan_amount double, issue_d date, default int")
    want = {}
    for i, member, _, issued, _ in rows:
        prior = [r for r in rows if r[1] == member and month(r[3]) < month(issued)]
        known = [r for r in prior if month(r[3]) <= month(issued) - 12]
        since = month(issued) - max(month(r[3]) for r in prior) if prior else None
        want[i] = (len(prior), sum(r[2] for r in prior), since, len(known), sum(r[4] == 1 for r in known))
    assert {r.loan_id: tuple(r)[1:] for r in history.borrower_history(table).collect()} == want
