"""Find and take out personal data, and the terms that would give it away.

Four kinds of values are found by their form: e-mail addresses, IP addresses,
card numbers and phone numbers. Taking those out is not enough if a word near
them says whose they are. So the words beside each protected value are counted
over the corpus: a term t reveals the value e by log2(P(e | t) / P(e)) bits, and
where t mostly appears with one value it is taken out wherever it occurs, or
generalised to what kind of term it was.

Everything here is DataFrame expressions. Probabilities are shares of all
documents, copies included. Copies alone are no evidence, though: a term must
also stand beside the value in several different surroundings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.operators.cumulative import small_side

# The forms of protected values. The look-behinds and possessive repeats (++)
# change no match: they only keep a search from starting anew inside a run.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

SPANS = "array<struct<start:int,end:int,value:string>>"
TERM = r"[^\p{L}\p{N}]+"  # what lies between terms
CUT_WORD = r"\A[\p{L}\p{N}]+|[\p{L}\p{N}]+\z"
BESIDE = 60  # characters on each side of a value that count as its surroundings


@dataclass(frozen=True)
class Disclosure:
    """When a term gives a protected value away.

    It stands beside the value in at least ``contexts`` different surroundings,
    at least ``share`` of the documents with the term have it there, and it
    carries at least ``bits`` of information on the value.
    """

    contexts: int = 3
    share: float = 0.5
    bits: float = 6.0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    worth = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


# Signs without which a text has no value of the kind; looking for one is much cheaper than the pattern.
SIGN = {"email": "@", "phone": "+", "ip": "."}
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda v: F.lit(True)),
    "ip": (IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": (CARD, _passes_luhn),
    "phone": (PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
}


def _spans(hits: Column, gaps: Column) -> Column:
    """Start, end (in characters) and value of each match, from the matches and the texts between them."""
    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        return F.struct(end.alias("at"), F.array_append(done["out"], F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"))).alias("out"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    none = F.array().cast(SPANS)
    return F.when(F.size(hits) == 0, none).otherwise(F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda done: done["out"]))


def _valid(spans: Column, ok: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: ok(s["value"]))


def with_protected_values(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column per kind (``_email`` and so on): the spans of its values in ``text``."""
    value = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    found = docs.select("*", *[F.when(F.contains(value, F.lit(SIGN.get(k, ""))), F.regexp_extract_all(value, F.lit(p), F.lit(0))).otherwise(none).alias(f"_{k}_hits") for k, (p, _) in KINDS.items()])
    # Most texts have no value of a kind: those are not cut into pieces.
    found = found.select("*", *[F.when(F.size(f"_{k}_hits") > 0, F.split(value, p, -1)).alias(f"_{k}_gaps") for k, (p, _) in KINDS.items()])
    return found.select(*docs.columns, *[_valid(_spans(F.col(f"_{k}_hits"), F.col(f"_{k}_gaps")), ok).alias(f"_{k}") for k, (_, ok) in KINDS.items()])


def _beside(text: Column, span: Column) -> Column:
    """The text on both sides of a value, without words that the value or the far edge cuts: the corpus doesn't have those as terms."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    first = F.greatest(span["start"] - BESIDE + 1, F.lit(1))
    # One character more at each end shows whether a word goes on there.
    sides = F.substr(padded, first, span["start"] + 3 - first), F.substr(padded, span["end"] + 1, F.lit(BESIDE + 2))
    return F.concat_ws("\n", *[F.regexp_replace(side, CUT_WORD, "") for side in sides])


def _terms(beside: Column) -> Column:
    return F.filter(F.split(F.lower(beside), TERM), lambda t: F.length(t) > 2)


def _term_pairs(place: Column) -> Column:
    return F.transform(_terms(place["beside"]), lambda t: F.concat_ws(" ", t, place["value"]))


def revealing_terms(found: DataFrame, docs: DataFrame, key: str, text: str, rule: Disclosure) -> DataFrame:
    """(doc key, terms): the terms in each document that give a protected value away.

    ``found`` are the documents with protected values. The corpus is searched
    only for terms that stand beside one value often enough.
    """
    places = F.transform(F.concat(*[F.col(f"_{k}") for k in KINDS]), lambda s: F.struct(F.lower(s["value"]).alias("value"), _beside(F.col(text), s).alias("beside")))
    # Copies, and documents that share all their surroundings, are one row with their number.
    alike = saved(found.groupBy(places.alias("places")).agg(F.count(F.lit(1)).alias("documents")), "alike")

    def documents_with(things: Column, thing: str, name: str) -> DataFrame:
        return alike.select("documents", F.explode(F.array_distinct(things)).alias(thing)).groupBy(thing).agg(F.sum("documents").alias(name))

    # A term and a value as one string: terms have no blanks, so the first one parts them.
    surroundings = alike.select(F.explode("places").alias("place")).distinct()
    contexts = surroundings.select(F.explode(F.array_distinct(_term_pairs(F.col("place")))).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("contexts"))
    both = documents_with(F.flatten(F.transform("places", _term_pairs)), "pair", "both")
    # A term that stands beside other values in too many documents can't reach the share, so it needn't be counted in the corpus.
    least = documents_with(F.flatten(F.transform("places", lambda p: _terms(p["beside"]))), "term", "least")
    terms = (contexts.where(F.col("contexts") >= rule.contexts).join(both, "pair")
             .select(F.substring_index("pair", " ", 1).alias("term"), F.expr("substr(pair, instr(pair, ' ') + 1)").alias("value"), "both")
             .join(least, "term").where(F.col("both") >= F.col("least") * rule.share).select("value", "term", "both"))
    terms = saved(terms, "terms")
    if terms.isEmpty():
        return docs.select(key, F.array().cast("array<string>").alias("terms")).limit(0)
    sought = small_side(terms.select("term").distinct())
    held = saved(docs.select(key, F.explode(F.array_distinct(F.split(F.lower(text), TERM))).alias("term")).join(sought, "term"), "term-documents")
    in_corpus = held.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    total = docs.count()
    share = F.col("both") / F.col("documents")
    values = documents_with(F.transform("places", lambda p: p["value"]), "value", "seen")
    telling = (terms.join(in_corpus, "term").join(values, "value")
               .where((share >= rule.share) & (F.log2(share * total / F.col("seen")) >= rule.bits)).select("term").distinct())
    return held.join(small_side(telling), "term").groupBy(key).agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text", rule: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with the columns email, ip, card, phone and term: the spans (start, end, value) of each.

    Positions count characters from 0, and the end is exclusive. Spans of one
    kind never overlap; those of different kinds may. Null and empty texts have
    none. Each row gives one row, also if its key is repeated or null; terms are
    looked up by key, so a row without one keeps them. Columns
    of ``docs`` with the names of kinds are replaced.
    """
    docs = docs.drop(*KINDS, "term")
    marked = saved(with_protected_values(docs, text), "marked")
    some = F.lit(False)
    for k in KINDS:
        some = some | (F.size(f"_{k}") > 0)
    found = saved(marked.where(some).select(key, text, *[f"_{k}" for k in KINDS]), "protected")
    terms = revealing_terms(found, marked, key, text, rule).select(F.col(key).alias("_key"), F.col("terms").alias("_terms"))
    value = F.coalesce(F.col(text), F.lit(""))
    # The terms of a document as one pattern; terms have no signs, so nothing needs escaping.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    joined = marked.join(small_side(terms), F.col(key) == F.col("_key"), "left")
    hits = F.when(F.col("_terms").isNotNull(), F.regexp_extract_all(value, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))
    joined = joined.withColumn("_hits", hits).withColumn("_gaps", F.when(F.size("_hits") > 0, F.split(value, pattern, -1)))
    return joined.select(*docs.columns, *[F.col(f"_{k}").alias(k) for k in KINDS], _spans(F.col("_hits"), F.col("_gaps")).alias("term"))


def described(kinds: list[str]) -> Column:
    """The spans as text: ``kind:start:end`` by kind and start, joined by commas."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def sanitised(text: str) -> Column:
    """``text`` with each found value or term replaced by its kind in brackets; of overlapping ones the first stays named."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("name")))

    every = F.array_sort(F.concat(*map(named, [*KINDS, "term"])))

    def add(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], F.substr(F.col(text), done["at"] + 1, s["start"] - done["at"]), s["name"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], more).otherwise(done["out"]).alias("out"))

    folded = F.aggregate(every, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add)
    return F.when(F.size(every) == 0, F.col(text)).otherwise(F.concat(folded["out"], F.substr(F.col(text), folded["at"] + 1, F.length(text))))
