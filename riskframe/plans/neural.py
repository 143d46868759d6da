"""Neural default models: data-parallel MLP training with early stopping and
distributed batch scoring from saved weights."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import neural, prep, splits
from riskframe.operators.ranking import ranking_metrics
from riskframe.plans.preparation import encode_loans
from riskframe.session import work_path
from riskframe.sources.tables import LoanData

FIT_END = dt.date(2017, 6, 30)
SEED = 42


def _root(spark: SparkSession, base_dir: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, "mlp/" + hashlib.md5(base_dir.encode()).hexdigest()[:12])


def _encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    loans = LoanData(spark, base_dir).loan_book()
    return encode_loans(loans, loans.filter(F.col("issue_d") <= F.lit(FIT_END)))


def _cardinalities(spark: SparkSession, base_dir: str) -> list[int]:
    loans = LoanData(spark, base_dir).loan_book().filter(F.col("issue_d") <= F.lit(FIT_END))
    vocab = prep.fit_vocabulary(loans, prep.CATEGORICAL_FEATURES).groupBy("column_name").agg(F.max("code").alias("m"))
    sizes = {r["column_name"]: r["m"] for r in vocab.collect()}
    return [int(sizes.get(c, 0)) + 1 for c in prep.CATEGORICAL_FEATURES]


def validation_metrics(val: DataFrame, params: dict) -> tuple[float | None, float | None]:
    """PR-AUC and ROC-AUC on encoded loans. The metrics read the scores several times, so these are kept meanwhile."""
    scores = neural.score(val, params, keep=["label"]).withColumnRenamed("label", "y").cache()
    m = ranking_metrics(scores, []).first()
    scores.unpersist()
    return m["pr_auc"], m["roc_auc"]


def mlp_training(spark: SparkSession, base_dir: str, epochs: int = 80, patience: int = 10, shards: int | None = None,
                 seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Train the embedding MLP on a stratified 70/10/20 split with early stopping
    on validation PR-AUC; save the best weights and write test scores. Returns
    the epoch history. Large tables are trained in more ``shards``."""
    enc = _encoded(spark, base_dir).filter(F.col("label").isNotNull())
    ranked = splits.ranked(enc, ["label"], "loan_id", seed, "mlp")
    part = F.when(F.col("rank") < F.round(F.col("stratum_n") * 0.2), "test").when(
        F.col("rank") < F.round(F.col("stratum_n") * 0.3), "validation").otherwise("train")
    data = ranked.withColumn("part", part).drop("rank", "stratum_n").cache()
    train = data.filter(F.col("part") == "train")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    shards = shards or neural.shard_count(sum(counts.values()))
    train = neural.shard_rows(train, shards, seed).cache()
    # Every epoch scores these loans, so they lie in as few partitions as there are shards.
    val = data.filter(F.col("part") == "validation").coalesce(shards).cache()
    pos_weight = counts.get(0, 0) / max(counts.get(1, 0), 1)
    params = neural.init_params(len(prep.ENCODED_NUMERIC), _cardinalities(spark, base_dir), seed)
    best, best_ap, since, history = params, -1.0, 0, []
    for epoch in range(1, epochs + 1):
        lr = 1e-3 * 0.5 * (1 + math.cos(math.pi * (epoch - 1) / epochs))
        params, loss, _ = neural.train_epoch(train, params, epoch, lr, pos_weight, seed)
        ap, roc = validation_metrics(val, params)
        history.append((epoch, float(loss), ap, roc))
        if ap is not None and ap > best_ap + 1e-4:
            best, best_ap, since = params, ap, 0
        else:
            since += 1
            if since >= patience:
                break
    root = _root(spark, base_dir, out_dir)
    neural.params_frame(spark, best).write.mode("overwrite").parquet(f"{root}/weights")
    test = data.filter(F.col("part") == "test")
    neural.score(test, best).write.mode("overwrite").parquet(f"{root}/test_scores")
    for df in (data, train, val):
        df.unpersist()
    return spark.createDataFrame(history, "epoch int, train_loss double, val_pr_auc double, val_roc_auc double")


def neural_batch_scoring(spark: SparkSession, base_dir: str, weights_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score every loan with saved MLP weights (training them first when no
    weights exist yet), one forward pass per Arrow batch."""
    path = weights_path or f"{_root(spark, base_dir, out_dir)}/weights"
    try:
        params = neural.params_from_frame(spark.read.parquet(path))
    except Exception:  # no saved weights yet: train once, then score
        mlp_training(spark, base_dir, out_dir=out_dir)
        params = neural.params_from_frame(spark.read.parquet(path))
    return neural.score(_encoded(spark, base_dir), params)
