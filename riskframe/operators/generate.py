"""Stand-in loan tables with known default drivers, generated from given keys.

Every column is a pure function of (seed, column tag, key) through keyed
hash draws, so a table regenerates identically on any cluster layout. The
label follows a logistic model of FICO, debt-to-income, rate, utilisation,
loan-to-income and term; its intercept is solved so that the mean default
probability equals the target rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import clip, sigmoid
from riskframe.functions.draws import normal, uniform
from riskframe.operators.calibration import fit_offset
from riskframe.operators.prep import band_grade, base_rate

FIRST_MONTH = (2014, 1)
MONTHS = 60  # 2014-01 .. 2018-12


def generate(keys: DataFrame, seed: int = 42, key: str = "loan_id", target_rate: float = 0.18,
             trend: bool = False) -> DataFrame:
    k = F.col(key)
    fico = F.round(clip(700.0 + 35.0 * normal(seed, "fico", k), 600.0, 850.0), 0)
    amount = F.round(clip(F.exp(9.4 + 0.5 * normal(seed, "loan_amount", k)), 500.0, 40000.0) / 100.0, 0) * 100.0
    income = F.round(clip(F.exp(11.0 + 0.55 * normal(seed, "annual_income", k)), 15000.0, 500000.0) / 100.0, 0) * 100.0
    term = F.when(uniform(seed, "term", k) >= 0.7, F.lit(60)).otherwise(F.lit(36))
    dti = F.round(clip(18.0 + 8.0 * normal(seed, "dti", k), 0.0, 60.0), 2)
    revol = F.round(clip(50.0 + 20.0 * normal(seed, "revol_util", k), 0.0, 100.0), 1)
    month = F.floor(uniform(seed, "issue_d", k) * MONTHS).cast("int")
    issue = F.add_months(F.make_date(F.lit(FIRST_MONTH[0]), F.lit(FIRST_MONTH[1]), F.lit(1)), month)
    base = keys.select(k.alias("loan_id")).select(
        "loan_id", fico.alias("fico"), amount.alias("loan_amount"), income.alias("annual_income"),
        term.alias("term"), dti.alias("dti"), revol.alias("revol_util"), issue.alias("issue_d"),
        normal(seed, "noise_1", F.col("loan_id")).alias("noise_1"),
        normal(seed, "noise_2", F.col("loan_id")).alias("noise_2"))
    base = base.withColumn("grade", band_grade(F.col("fico")))
    raw_rate = clip(base_rate(F.col("grade")) + normal(seed, "int_rate", F.col("loan_id")), 5.0, 30.0)
    base = base.withColumn("_rate", raw_rate).withColumn("int_rate", F.round("_rate", 2))
    z = (-1.6 * (F.col("fico") - 700) / 30 + 0.9 * (F.col("dti") - 18) / 8 + 0.6 * (F.col("_rate") - 13) / 5
         + 0.4 * (F.col("revol_util") - 50) / 25 + 1.2 * F.col("loan_amount") / F.col("annual_income")
         + 0.15 * (F.col("term") == 60).cast("double"))
    if trend:
        year = F.year("issue_d")
        z = z + 0.2 * (year - 2016) - F.when(year >= 2018, 0.5 * (F.col("_rate") - 13) / 5).otherwise(0.0)
    base = base.withColumn("_z", z).cache()
    offset = fit_offset(base.select(F.lit(0).alias("_g"), F.col("_z").alias("z")), ["_g"], target_rate,
                        score="z", score_is_logit=True).first()["offset"]
    p = sigmoid(F.col("_z") + F.lit(offset))
    out = base.withColumn("default", (uniform(seed, "default", F.col("loan_id")) < p).cast("int"))
    return out.select("loan_id", "loan_amount", "term", "int_rate", "grade", "fico", "dti", "annual_income",
                      "revol_util", "noise_1", "noise_2", "default", "issue_d")

