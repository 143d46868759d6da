"""Every stage of the corpus pipeline, and all of them in a row; all texts are made up for the tests."""

import random

import pytest
import tiktoken

import corpus_pipeline
from riskframe.llm import queries
from riskframe.llm.byte_bpe import read_ranks
from riskframe.llm.pieces import PATTERN

# Names that stages use for columns of their own, with a value that has to come back.
CLASHING = ["id", "row", "_row", "_key", "_text", "email", "term", "terms", "score", "lang_pred", "n_hit", "items", "clean_text", "component_id", "unit"]
SCHEMA = "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"`{c}` string" for c in CLASHING)
PASSAGE = " ".join(f"item{i}" for i in range(15))


def passage(seed, letters="abcdefgh", size=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(size))


def table(spark, texts, first=0):
    rows = [(None if text == "no id" else first + i, text, "xx", len(text or ""), *[f"{c}{i}" for c in CLASHING]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


STAGES = dict(corpus_pipeline.STAGES)
FILTERS = [name for name in STAGES if name != "tokens"]


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, folder, name):
    assert STAGES[name](spark, table(spark, []), folder).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_clean_documents_and_their_columns_stay(spark, folder, name):
    docs = table(spark, [passage(i) for i in range(12)])
    left = STAGES[name](spark, docs, folder)
    assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.collect())


def test_texts_without_a_language_go(spark, folder):
    left = corpus_pipeline.in_one_language(spark, table(spark, [passage(1), None, "", "12 34 !", "no id"]), folder)
    assert sorted(r.text for r in left.collect()) == sorted([passage(1), "no id"])


def test_benchmark_passages_are_cut_out(spark, folder):
    docs = table(spark, [f"before {PASSAGE} behind", PASSAGE, None, "", f"{passage(1, size=400)} {PASSAGE}"])
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_benchmarks(spark, docs, folder).collect()}
    assert left == {0: ("before  behind", 14), 2: (None, None), 3: ("", 0), 4: (f"{passage(1, size=400)} {PASSAGE}", len(passage(1, size=400)) + 1 + len(PASSAGE))}


def test_private_data_goes_also_from_rows_without_an_id(spark, folder):
    texts = [f"n{i} Zorblatt: write to zed@corp.example about item" for i in range(4)] + [f"n{i} write to u{i}@x.org about item" for i in range(400)] + [None, ""]
    docs = table(spark, texts).union(table(spark, ["Zorblatt left"]).withColumn("doc_id", corpus_pipeline.F.lit(None).cast("long")))
    left = corpus_pipeline.without_private_data(spark, docs, folder).collect()
    assert [r.text for r in left if r.doc_id is None] == ["[TERM] left"] and not any("@" in (r.text or "") for r in left)
    assert sorted(r.doc_id for r in left if not r.text) == [404, 405] and sorted(r.terms for r in left if r.doc_id == 7) == ["terms7"]


def test_all_stages(spark, folder):
    near = passage(3).split()
    texts = [passage(1), passage(2), passage(1), " ".join([*near[:-1], "other"]), " ".join(near), f"write to a@b.org {passage(5)}", "!", None]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    ranks = read_ranks(queries.tokenizer_file(queries.RANKS))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: library.decode(r.ids) for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == {0: texts[0], 1: texts[1], 3: texts[3], 5: f"write to [EMAIL] {passage(5)}"}
