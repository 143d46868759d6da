"""Operators against plain versions, round trips and held-out labels; all rows are made up for the tests."""

import os
import pickle
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers

import corpus_pipeline
import plain
from riskframe.llm import byte_bpe, contamination, jaccard, page_text, pieces, private_data, queries
from riskframe.llm.byte_bpe import BytePairCodec, encode_documents, read_ranks
from riskframe.llm.contamination import find_passages
from riskframe.llm.jaccard import jaccard_groups
from riskframe.llm.language import LanguageField, fit_languages, identify_languages
from riskframe.llm.pieces import PATTERN
from riskframe.llm.token_files import pack, unpack
from riskframe.llm.tool_calls import link_tool_calls, steps
from riskframe.llm.toxicity import ClauseGrammar
from riskframe.llm.vectors import near_vectors


def documents():
    """Texts with near and exact copies, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 12, 40, 200]))) for _ in range(60)]
    for text in texts[:25]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [" ".join(changed), text.upper()]
    texts += [None, "", " \n\t ", "é 😀 ß", "w1\x00w2", " ".join(rng.choices(words, k=20000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), "doc_id long, text string").selectExpr("*", "'x' AS n", "1 AS id", "2 AS score")


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_jaccard_groups_equal_all_pairs(docs, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, width, percent).collect()}
    assert got == plain.jaccard_groups(documents(), width, percent)


def test_jaccard_groups_in_many_blocks(docs, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    monkeypatch.setattr(jaccard, "set_keys", lambda grams, percent, counts: np.ones(min(1, len(grams)), np.uint64))  # all are candidates
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, 5, 80).collect()}
    assert got == plain.jaccard_groups(documents(), 5, 80)


def test_one_row_of_each_group_of_copies_is_kept(spark):
    # Made-up rows with repeated and null ids; id 2 has two texts, one of them a copy of id 1.
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(2, a), (1, a), (1, a), (None, a), (2, b), (None, c), (None, c), (5, None), (6, None)]
    left = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (5, None), (6, None)], key=str)


@pytest.mark.parametrize("part_bytes", [contamination.PART_BYTES, 60])
def test_passages_equal_plain_search(spark, docs, part_bytes):
    rows = documents()
    items = [(1, " ".join(rows[59][1].split()[:30])), (2, rows[5][1]), (3, "é 😀"), (4, None), (5, "w7"), (6, rows[5][1])]
    items += [(7, " ".join(rows[59][1].split()[20:45])), (8, "w7 w8"), (9, " ".join(rows[58][1].split()[:7]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    for r in find_passages(docs, table, part_bytes=part_bytes).collect():
        assert (r.n_words, r.n_hit, r["items"]) == plain.benchmark_hits(dict(rows)[r.doc_id], items)


def test_passages_of_random_items_equal_plain_search():
    # Made-up texts of few words, so that passages repeat within and across items.
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices("abcd", k=n))
    for window in (3, 5, 13):
        items = [(i, text(rng.randrange(0, 30))) for i in range(12)]
        automaton = contamination.PassageAutomaton(items, window)
        texts = [text(rng.randrange(0, 80)) for _ in range(60)]
        for row, (words, spans, _, names) in zip(texts, automaton.scan(pa.array(texts))):
            assert (words, sum(b - a for a, b in spans), sorted(names)) == plain.benchmark_hits(row, items, window)
    empty = contamination.PassageAutomaton([])
    assert list(empty.scan(pa.array(["a b", None]))) == [(2, [], [], set()), (0, [], [], set())]


def test_byte_bpe_equals_library(docs):
    ranks = read_ranks(queries.tokenizer_file(queries.RANKS))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(documents())
    for r in encode_documents(docs, ranks, keep_ids=True).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
    codec = BytePairCodec(ranks)
    odd = ["a" * 300, "'s", "\n\n", " 　"]
    assert [codec.decode(x).decode() for x in codec.encode_pieces(odd)] == odd


def test_encoder_stays_as_large_as_it_was(monkeypatch):
    ranks = read_ranks(queries.tokenizer_file(queries.RANKS))
    words = [f" {a}{b}" for a in ("pre", "over", "Zug", "été", "xq") for b in ("mium", "flow", "führer", "7", "zzyx", "ally") for _ in range(2)]
    codec = BytePairCodec(ranks)
    before = len(pickle.dumps(codec))
    plenty = [x.tolist() for x in codec.encode_pieces(words)]
    assert len(pickle.dumps(codec)) == before
    # Answers that push each other out, and pieces encoded a few at a time, give the same tokens.
    monkeypatch.setattr(byte_bpe, "PAIR_SLOTS", 2)
    monkeypatch.setattr(byte_bpe, "PIECES_AT_ONCE", 7)
    assert [x.tolist() for x in BytePairCodec(ranks).encode_pieces(words)] == plenty


def test_pieces_are_tokenised_anew_when_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_REMEMBERED", 5)
    codes = pieces.PieceCodes(lambda found: [np.frombuffer(x.encode("utf-32-le"), np.uint32) for x in found])
    texts = ["one two three four", None, "five six one seven eight nine", "", "two nine  ten's"]
    for text in texts * 2:
        assert [x.tobytes().decode("utf-32-le") for x in codes.ids(pa.array([text], pa.string()))] == [text or ""]


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 1001).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits, len(ids)) == ids).all()


def test_token_files_give_every_document(spark, small_dir):
    rows = queries.packed_token_files(spark, small_dir).orderBy("doc_id").collect()
    assert len(rows) == spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    assert [r.start for r in rows] == np.concatenate(([0], np.cumsum([r.n_tokens for r in rows])[:-1])).tolist()
    library = tokenizers.Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()}
    for r in rows:
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_private_values_equal_plain_patterns(spark):
    texts = ["a@b.com_x@y.org", "1.2.3.4.5.6.7.8 999.1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (168) 555-5254.", "é😀 bob@x.de", None, "", "a.b@c..d"]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.select("doc_id", private_data.described([*private_data.KINDS]).alias("spans")).collect():
        assert r.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in plain.protected_values(texts[r.doc_id]))


def test_terms_beside_one_value_are_taken_out(spark):
    rows = [(i, f"n{i} Zorblatt: write to zed@corp.example about item") for i in range(4)] + [(10, "Zorblatt left")] + [(100 + i, f"n{i} write to u{i}@x.org about item") for i in range(400)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.clean for r in found.select("doc_id", private_data.sanitised("text").alias("clean")).collect()}
    assert texts[10] == "[TERM] left" and texts[100] == "n0 write to [EMAIL] about item"


def test_copies_count_on_both_sides_of_a_terms_share(spark):
    # Made-up people and addresses: one text has 50 copies, and "quibble" is cut to "quibb" by the edge of the surroundings.
    far = " ".join(["ab"] * 18)
    rows = [f"n{i} Zorblatt: write to zed@corp.example {far} quibble" for i in (0, 1, 2, *[3] * 50)] + ["Zorblatt left, quibb stayed"]
    rows += [f"n{i} write to u{i}@x.org about item" for i in range(8000)]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert found.where("doc_id = 53").select(private_data.sanitised("text")).first()[0] == "[TERM] left, quibb stayed"


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    x = np.concatenate((base, base[:20] + rng.normal(size=(20, 8)) * 0.15, base[:5], base[:3] * 4))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    groups = plain.groups_of_links(range(len(x)), np.argwhere(near).tolist())
    assert len(got) == len(rows) and all((got[i].n_links, got[i].component_id) == (near[i].sum(), groups[i]) for i in range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (200, 201, 202, 203))


def test_languages_and_toxicity_of_held_out_texts(spark, mid_dir):
    rows = queries.document_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    rows = queries.toxic_documents(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.9


def test_rare_languages_are_known(spark):
    # Made-up languages, each with its own letters; "rare" has one text of 6,001.
    rng = random.Random(5)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcdef"), "one") if i % 2 else (i, text("ghijkl"), "two") for i in range(6000)] + [(6000, text("uvwxyz"), "rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = fit_languages(table, table.doc_id >= 0)
    assert field.languages == ["one", "rare", "two"]
    new = spark.createDataFrame([(1, text("uvwxyz")), (2, text("abcdef"))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(new, field).collect()} == {1: "rare", 2: "one"}


def test_models_without_training_rows(spark, docs):
    assert {r.lang_pred for r in identify_languages(docs, LanguageField([])).collect()} == {"und"}
    assert [ClauseGrammar().score(c) for c in ClauseGrammar().clauses(pa.array(["fine", None]))] == [0, 0]


def test_page_text():
    page = '<title>x</title><nav>menu</nav><article><h1>T</h1><p>a &amp;\n b<p>c<!-- no --><form>f</form></article><footer>z</footer>'
    assert page_text.page_blocks(page) == (["T", "a & b", "c"], [])
    # Wrappers of whole pages, and names that only contain one of an aside.
    for page, blocks in {
        '<div class="site has-sidebar"><article>a</article></div>': ["a"],
        '<div id="promo"><main><p>a</main><div class="comments"><article>late</article></div></div>': ["a"],
        '<article><p class="share-price">1.20<figure><figcaption>view</figcaption></figure></article>': ["1.20", "view"],
        '<article>a<div class="ad">x</div><div class="wide site-footer">y</div><div id=related-posts>z</div></article>': ["a"],
        '<aside class="x"><article>teaser</article></aside><article>a</article>': ["a"],
    }.items():
        assert page_text.page_blocks(page)[0] == blocks
    shared = "one two three four five six seven eight".split()
    flags = page_text.repeated_words([[[*shared, "own"]], [["other", *shared]], [["single"]]])
    assert flags[0][0].tolist() == [True] * 8 + [False] and flags[1][0].tolist() == [False] + [True] * 8 and not flags[2][0].any()


def test_large_hosts_lose_what_two_pages_share(spark, monkeypatch):
    # Made-up pages: each line of nine words stands on two pages far apart, and a short block on all.
    monkeypatch.setattr(page_text, "STREAM_PAGES", 3)
    line = lambda i: " ".join(f"s{i}x{k}" for k in range(9))
    rows = [(i, f"http://a.example/{i}", f"<p>own{i} {line(i % 20)} end{i}<p>all rights") for i in range(40)] + [(40, "http://b.example/", f"<p>{line(0)}<p>all rights")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"own{i} end{i}" for i in range(40)} | {40: f"{line(0)}\n\nall rights"}


def test_blocks_beside_an_article_are_compared_across_pages(spark, monkeypatch):
    # Made-up pages: a lead before the article is the page's own; a notice is marked as one on a single page only.
    notice = "this site is kept by volunteers and lives on gifts"
    rows = [(i, f"http://a.example/{i}", f"<nav>menu{i}</nav><div>lead {i}</div><article>shared<p>text {i}</article><div>{notice}</div>") for i in range(3)]
    rows += [(3, "http://a.example/3", f"<article>shared</article><footer>{notice}</footer>"), (4, "http://b.example/", f"<p>{notice}"), (5, None, None)]
    rows += [(6, "http://c.example/1", f"<p>own<p>{notice}"), (7, "http://c.example/2", f"<article>a</article><footer>{notice}</footer>")]
    want = {i: f"lead {i}\n\nshared\n\ntext {i}" for i in range(3)} | {3: "shared", 4: notice, 5: "", 6: "own", 7: "a"}
    for size in (2000, 1):
        monkeypatch.setattr(page_text, "STREAM_PAGES", size)
        got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r.page_id: r.text for r in got} == want


def test_tool_calls(spark):
    calls = spark.createDataFrame([(1, 2, "b", "f", '{"x": "$a"}'), (1, 1, "a", "f", '{ "y":1, "x":"q" }'), (1, 3, "c", "f", '{"x":"$d"}'), (1, 4, "d", "g", "junk $c"), (1, 5, None, "f", None)],
                                  "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "r")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("f", "x", "string", True)], "name string, field string, type string, required boolean")
    got = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert got["a"].json == '{"arguments":{"x":"q","y":1},"id":"a","name":"f","result":"r"}' and got["a"].errors == ["unknown y"]
    assert (got["a"].step, got["b"].step, got[None].step) == (1, 2, None) and "unknown tool" in got["d"].errors
    assert '"raw_arguments":"junk $c"' in got["d"].json and "raw_arguments" not in got["a"].json


def test_steps_equal_plain_order(spark):
    # Made-up calls: each uses some earlier ones, an unknown one, or, in conversation 9, one of a circle.
    rng = random.Random(4)
    rows = [(c, f"k{i}", [f"k{j}" for j in rng.sample(range(i), min(i, rng.randrange(3)))] + ["gone"] * (i % 4 == 0)) for c in range(8) for i in range(12)]
    rows += [(9, "a", ["b"]), (9, "b", ["a"]), (9, "c", ["a"]), (9, "d", []), (9, "e", ["d", "d"])]
    want = {}
    for c, call, uses in rows[:-5]:
        want[c, call] = 1 + max([want[c, u] for u in uses if u != "gone"], default=0)
    want |= {(9, "d"): 1, (9, "e"): 2}
    schema = "conv_id long, call_id string, uses array<string>"
    assert {(r.conv_id, r.call_id): r.step for r in steps(spark.createDataFrame(rows, schema)).collect()} == want
    assert steps(spark.createDataFrame([], schema)).collect() == []
