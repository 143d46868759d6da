"""Jobs that run the operators over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import private_data
from riskframe.llm.archives import read_archives, write_archives
from riskframe.llm.byte_bpe import encode_documents, read_ranks
from riskframe.llm.contamination import find_passages, is_contaminated, item_digest
from riskframe.llm.importance import resample
from riskframe.llm.jaccard import jaccard_groups
from riskframe.llm.language import fit_languages, identify_languages
from riskframe.llm.page_text import main_text
from riskframe.llm.token_files import LibraryEncoder, read_token_files, write_token_files
from riskframe.llm.toxicity import THRESHOLD, fit_grammar, score_toxicity
from riskframe.llm.vectors import near_vectors
from riskframe.session import work_path

RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokeniser's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(_table(spark, sf_dir, "documents"), width=3, percent=90)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of four is held out from the fit."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(4) == 2
    grammar = fit_grammar(docs, _table(spark, sf_dir, "labels"), ~held_out)
    return score_toxicity(docs, grammar).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "clauses")


def private_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, and terms that give it away."""
    kinds = list(private_data.KINDS)
    found = private_data.find_private_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(private_data.described(kinds), 256).alias("base_sha256"), private_data.described([*kinds, "term"]).alias("spans"))


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token files, then read them back."""
    from tokenizers import Tokenizer

    with open(tokenizer_file(TOKENIZER)) as file:
        definition = file.read()
    size = Tokenizer.from_str(definition).get_vocab_size()
    manifest = write_token_files(_table(spark, sf_dir, "documents"), work_path(spark, f"tokens-{uuid.uuid4().hex}"), LibraryEncoder(definition), size, END_ID)
    return read_token_files(manifest)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document; one fold of five is held out from the fit."""
    docs, held_out = _table(spark, sf_dir, "documents"), _fold(5) == 0
    found = identify_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, sf_dir, "embeddings"), cosine=0.95)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and the text decoded from them, as digests."""
    return encode_documents(_table(spark, sf_dir, "documents"), read_ranks(tokenizer_file(RANKS)))


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(_table(spark, sf_dir, "pages"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of them."""
    found = find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), item_digest(F.col("items")).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they look like the benchmark texts, in exact order."""
    return resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), percent=25, seed=7)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read them back with every record checked."""
    manifest = write_archives(_table(spark, sf_dir, "pages"), work_path(spark, f"archives-{uuid.uuid4().hex}"))
    return read_archives(manifest, payloads=False).drop("payload", "url")
