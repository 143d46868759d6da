"""Splits, samples, features and the lender export parser on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.operators import prep
from riskframe.plans.preparation import _month_bounds
from riskframe.sources import export
from riskframe.sources.tables import LENDER_EXPORT


def _loans(spark, n=1000):
    return spark.createDataFrame([(i * 7 + 3, 1 if i % 5 == 0 else (None if i % 97 == 0 else 0)) for i in range(n)],
                                 "loan_id long, default int")


def test_instalment_and_credit_age(spark):
    df = spark.createDataFrame([(10000.0, 12.0, 36, 60000.0, 5, "MORTGAGE"), (10000.0, 0.0, 36, 0.0, 5, "RENT"),
                                (5000.0, None, 60, 50000.0, None, "OWN")],
                               "loan_amount double, int_rate double, term int, annual_income double, emp_length int, home_ownership string")
    rows = prep.engineer_features(df).collect()
    assert round(rows[0]["installment_estimate"], 2) == 332.14
    assert rows[0]["credit_age_proxy"] == 5 and rows[1]["credit_age_proxy"] == 0
    assert rows[1]["installment_estimate"] == pytest.approx(10000 / 36) and rows[1]["loan_to_income"] is None
    assert rows[2]["credit_age_proxy"] is None


def test_overlapping_split_bounds_are_rejected():
    assert _month_bounds("2017-06", "2018-01") == (dt.date(2017, 6, 30), dt.date(2018, 1, 1))
    with pytest.raises(ValueError):
        _month_bounds("2018-03", "2018-01")


def test_export_parsing(spark):
    # Made-up lender export rows covering messy text forms.
    base = ["500", " 36 months", "10.35%", "B", "10+ years", "x", "RENT", "50000", "car", "10", "690", "694",
            "5", "38.7%", "Dec-2014", "Fully Paid", None]
    def row(i, **kw):
        r = dict(zip(["id", "loan_amnt", "term", "int_rate", "grade", "emp_length", "emp_title", "home_ownership",
                      "annual_inc", "purpose", "dti", "fico_range_low", "fico_range_high", "open_acc",
                      "revol_util", "issue_d", "loan_status", "desc"], [str(i)] + base))
        r.update(kw)
        return tuple(r[c] for c in ["id", "loan_amnt", "term", "int_rate", "grade", "emp_length", "emp_title",
                                    "home_ownership", "annual_inc", "purpose", "dti", "fico_range_low",
                                    "fico_range_high", "open_acc", "revol_util", "issue_d", "loan_status",
                                    "desc"]) + (dt.date(2019, 1, 1),)
    rows = [row(1), row(2, emp_length="< 1 year", loan_status="Charged Off", revol_util=None),
            row(3, emp_length="5 years", term="60 months", loan_status="Late (31-120 days)"),
            row(4, emp_length="n/a", loan_status="Default", fico_range_high=None),
            row(5, emp_length=None, loan_status="Current", int_rate=" 7.5%", revol_util="junk"),
            row(6, issue_d="2015/13/01"), row(7, dti=None), (" x",) + row(8)[1:], row(9, term="xx months")]
    raw = spark.createDataFrame(rows, LENDER_EXPORT)
    typed = {r["loan_id"]: r for r in export.typed_loans(export.latest_snapshots(raw)).collect()}
    assert [typed[i]["emp_length"] for i in (1, 2, 3, 4, 5)] == [10, 0, 5, 0, 0]
    assert [typed[i]["default"] for i in (1, 2, 3, 4, 5)] == [0, 1, 1, 1, 0]
    assert typed[1]["fico"] == 692.0 and typed[4]["fico"] == 690.0
    assert typed[1]["issue_d"] == dt.date(2014, 12, 1) and typed[1]["term"] == 36 and typed[3]["term"] == 60
    assert typed[2]["revol_util"] is None and typed[5]["revol_util"] is None and typed[5]["int_rate"] == 7.5
    assert typed[6]["reason"] == "missing_issue_d" and typed[7]["reason"] == "missing_dti"
    assert typed[9]["term"] is None and 8 not in typed
    assert export.unparsable_ids(raw).count() == 1
