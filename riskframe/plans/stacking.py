"""Stacked ensemble of the base models' stored scores: alignment per loan, a
logistic meta-learner fitted on held-out validation loans, and its comparison
with the bases on held-out test loans."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import ratio_or_zero
from riskframe.operators import stacking
from riskframe.operators.ranking import brier, ranking_metrics
from riskframe.operators.scoring import clean_scores
from riskframe.operators.thresholds import cheapest, grid_counts, with_rates
from riskframe.session import run_path
from riskframe.sources.tables import LoanData

ALL_MODELS = ["boosted_trees", "ft_transformer", "logistic", "mlp", "random_forest", "stack"]
BASES = ["boosted_trees", "ft_transformer", "logistic", "mlp", "random_forest"]
MISS_COST = 5  # false alarms that cost as much as a missed default


def _aligned(spark: SparkSession, base_dir: str, split: str, models=ALL_MODELS) -> DataFrame:
    s = clean_scores(LoanData(spark, base_dir).model_scores(), split=split)
    return stacking.align(s, models)


def align_model_scores(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """One row per loan with one score column per model in name order, flagging incomplete loans."""
    return _aligned(spark, base_dir, split)


ALIGN_MODEL_SCORES_SQL = """WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE score IS NOT NULL AND split = 'test'),
l AS (SELECT loan_id, model, arg_max(score, (scored_at, score_id)) AS score FROM s GROUP BY loan_id, model)
SELECT loan_id, """ + ", ".join(f"max(score) FILTER (WHERE model = '{m}') AS {m}" for m in ALL_MODELS) + \
    ", " + " AND ".join(f"count(*) FILTER (WHERE model = '{m}') > 0" for m in ALL_MODELS) + \
    " AS complete FROM l GROUP BY loan_id"


def _bases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out loans that all base models scored, one column per model: loan_id, split and the label ``y`` (null without a booked loan)."""
    data = LoanData(spark, base_dir)
    scores = clean_scores(data.holdout_scores(), split=["validation", "test"])
    rows = [stacking.align(scores.filter(F.col("split") == split), BASES).filter("complete").withColumn("split", F.lit(split)) for split in ("validation", "test")]
    loans = data.loan_book().select("loan_id", F.col("default").alias("y"))
    return rows[0].unionByName(rows[1]).drop("complete").join(loans, "loan_id", "left")


def _fit(bases: DataFrame) -> dict[str, float] | None:
    """The stack's weight per base model and its intercept, fitted on validation loans; None unless both outcomes occur there."""
    train = bases.filter((F.col("split") == "validation") & F.col("y").isNotNull()).select("y", *BASES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.select("y").distinct().count() < 2:
            return None
        return stacking.fit_stack(train, BASES)
    finally:
        train.unpersist()


def _stacked(bases: DataFrame, weights: dict[str, float]) -> DataFrame:
    return bases.filter(F.col("split") == "test").withColumn("stacked", stacking.stack_score(weights, BASES))


def stacked_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stack the five base models on their raw probabilities and score every held-out test loan, booked or not."""
    bases = _bases(spark, base_dir)
    weights = _fit(bases)
    if weights is None:
        return spark.createDataFrame([], "loan_id bigint, stack_score double")
    return _stacked(bases, weights).select("loan_id", F.col("stacked").alias("stack_score"))


def stack_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacker's coefficient per base model, largest signed value first."""
    weights = _fit(_bases(spark, base_dir)) or {}
    ranked = sorted((m for m in BASES if m in weights), key=lambda m: (-weights[m], m))
    return spark.createDataFrame([(m, weights[m], i) for i, m in enumerate(ranked, 1)], "model string, weight double, rank int")


def _long(stacked: DataFrame) -> DataFrame:
    """One row per model and booked test loan: model, y and p; the same loans for each model."""
    return stacked.filter(F.col("y").isNotNull()).unpivot(["loan_id", "y"], [*BASES, "stacked"], "model", "p")


def stack_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """PR-AUC, ROC-AUC and Brier of the stack and each base on the same test loans."""
    bases = _bases(spark, base_dir)
    weights = _fit(bases)
    if weights is None:
        return spark.createDataFrame([], "model string, n bigint, pr_auc double, roc_auc double, brier double")
    long = _long(_stacked(bases, weights))
    return ranking_metrics(long, ["model"]).join(brier(long, ["model"]), "model").select("model", "n", "pr_auc", "roc_auc", "brier")


def stack_release_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the stacked model from held-out base scores and publish what each model costs at its best threshold.

    A missed default costs five false alarms. Written beside the report: the
    aligned base scores, their pairwise correlations, the stack's weights and
    intercept, and the stacked test scores. Without both outcomes among the
    validation loans there is no stack, and the report is empty.
    """
    path = out_dir or run_path(spark, "stack_release")
    _bases(spark, base_dir).write.parquet(f"{path}/base_scores")
    bases = spark.read.parquet(f"{path}/base_scores")
    pairs = [(a, b) for i, a in enumerate(BASES) for b in BASES[i + 1:]]
    found = bases.agg(*[F.corr(a, b).alias(f"{a}:{b}") for a, b in pairs]).first()
    spark.createDataFrame([(a, b, found[f"{a}:{b}"]) for a, b in pairs], "model string, other string, correlation double").coalesce(1).write.json(f"{path}/correlations")
    weights = _fit(bases)
    spark.createDataFrame(sorted((weights or {}).items()), "term string, weight double").coalesce(1).write.json(f"{path}/stack")
    if weights is None:
        return spark.createDataFrame([], "model string, threshold double, precision double, recall double, f1 double, cost double, cost_at_half double, saving double")
    _stacked(bases, weights).select("loan_id", "y", *BASES, "stacked").write.parquet(f"{path}/test_scores")
    counts = grid_counts(_long(spark.read.parquet(f"{path}/test_scores")), ["model"])
    cost = lambda misses, alarms: (F.col(misses) * MISS_COST + F.col(alarms)).cast("double")
    best = with_rates(cheapest(counts, ["model"], cost("fn", "fp"))).withColumn("cost_at_half", cost("fn_half", "fp_half"))
    return best.select("model", F.round("threshold", 2).alias("threshold"), "precision", "recall", "f1", "cost", "cost_at_half",
                       ratio_or_zero(F.col("cost_at_half") - F.col("cost"), F.col("cost_at_half")).alias("saving"))
