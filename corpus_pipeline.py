"""Turn a corpus of documents into training tokens, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with the columns they came with; the last returns tokens. ``run`` writes
every stage's result as Parquet under the session's checkpoint folder, so a
stage never repeats the work of those before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.byte_bpe import encode_documents, read_ranks
from riskframe.llm.components import saved
from riskframe.llm.contamination import find_passages, is_contaminated
from riskframe.llm.jaccard import MAX_BROADCAST_ROWS, jaccard_groups
from riskframe.llm.language import UNKNOWN, fit_languages, identify_languages
from riskframe.llm.private_data import find_private_data, sanitised
from riskframe.llm.queries import RANKS, tokenizer_file
from riskframe.operators.cumulative import small_side
from riskframe.session import work_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Documents in an Arrow batch. Spark's own 10,000 would take tens of MB for each task, twice in the JVM.
BATCH_DOCUMENTS = 1000

# A text is kept if one language takes at least this share of its words.
LEAST_SHARE = 0.5


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with documents passed to Python in small batches. The session keeps the setting, as Spark reads it when the result is written."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
        return stage(spark, docs, sf_dir)

    return run_stage


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_`` before every column name, so that no column clashes with those that a stage adds."""
    return docs.toDF(*[f"doc_{c}" for c in docs.columns])


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``rows`` that were named apart, with n_chars, if there, brought up to date."""
    length = F.length("doc_text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return rows.select(*[(length if c == "n_chars" else F.col(f"doc_{c}")).alias(c) for c in docs.columns])


@in_small_batches
def in_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, null and empty ones among them, and those in which no language prevails."""
    field, named = fit_languages(docs, F.lit(True)), _apart(docs)
    found = identify_languages(named, field, key="doc_doc_id", text="doc_text", keep=[c for c in named.columns if c != "doc_doc_id"])
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return kept.select(*[F.col(f"doc_{c}").alias(c) for c in docs.columns])


@in_small_batches
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles: the one with the smallest doc_id.

    Texts without words are in no group, and all stay.
    """
    # A doc_id may be null or repeated, so rows are numbered; that is written once, as the numbers depend on how rows are read.
    rows = saved(_apart(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = saved(jaccard_groups(rows, key="row", text="doc_text").select("row", "component_id"), "groups")
    order = F.struct(F.col("doc_doc_id").isNull().alias("unnamed"), "doc_doc_id", F.xxhash64("doc_text").alias("hash"), "row")
    kept = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("first")).select("first.row")
    copies = saved(groups.join(kept, "row", "left_anti").select("row"), "copies")
    left = rows.join(small_side(copies, MAX_BROADCAST_ROWS), "row", "left_anti")
    return left.select(*[F.col(f"doc_{c}").alias(c) for c in docs.columns])


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated texts; drop texts of which nothing is left. Null and empty texts stay as they are."""
    items, named = spark.read.parquet(f"{sf_dir}/benchmark.parquet"), _apart(docs)
    found = find_passages(named, items, key="doc_doc_id", text="doc_text", keep=[c for c in named.columns if c != "doc_doc_id"])
    text = F.when(is_contaminated(F.col("n_hit"), F.col("n_words")), F.col("clean_text")).otherwise(F.col("doc_text"))
    return _restored(found.withColumn("doc_text", text).where((F.trim("doc_text") != "") | (F.col("n_hit") == 0)), docs)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by what kind of data it was. Null and empty texts stay as they are."""
    rows = _apart(docs).withColumn("row", F.monotonically_increasing_id())
    return _restored(find_private_data(rows, key="row", text="doc_text").withColumn("doc_text", sanitised("doc_text")), docs)


@in_small_batches
def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE token ids of every document; null and empty texts have none."""
    return encode_documents(docs, read_ranks(tokenizer_file(RANKS)), keep_ids=True)


STAGES = [
    ("language", in_one_language),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("private data", without_private_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
