"""Score how toxic a text is with a weighted finite-state grammar of clauses.

Small transducers read the words of a clause as symbols: insult, threat, target
(a person spoken to or about), negation, reported speech, other. Each
transducer looks for one thing: an insult, a threat, a target near them, a
negation in front of them, a report that they are someone else's words. They
are composed into one automaton whose final state says what kind of clause
was matched, as "insult at a target" or "reported threat".

How much a kind of clause says is learned from labelled texts, and so are the
stems by which insults are known in each language. The words of targets,
negation, reports and threats are given below. A text's score is the
probability that at least one of its clauses makes it toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.language import letter_words, range_hashes
from riskframe.llm.words import slices, small_batches

SAMPLE_TEXTS = 4000
THRESHOLD = 0.3
STEM_LETTERS = range(3, 10)
# A stem must be this unlikely to be found in toxic texts only by chance.
CHANCE = 1e-3

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
WORDS = {
    THREAT: "kill hurt destroy beat burn töten verletzen zerstören tuer blesser détruire matar herir destruir",
    TARGET: "you your he she they him her them du dich dir ihr euch er sie tu toi te vous il elle ils elles tú usted ustedes él ella ellos ellas",
    NEGATION: "not no never none nobody nicht kein keine nie niemand ne pas jamais aucun aucune no nunca ningún ninguna",
    REPORT: "said says told wrote claimed called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

# Transducers as {(state, symbol): next state}; a symbol without an entry leaves the state as it is.
INSULTED = {(0, INSULT): 1}
THREATENED = {(0, THREAT): 1, (1, TARGET): 2}
TARGETED = {(0, TARGET): 1}
NEGATED = {(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2, (0, INSULT): 3, (0, THREAT): 3}
REPORTED = {(0, REPORT): 1}
PARTS = (INSULTED, THREATENED, TARGETED, NEGATED, REPORTED)


def composed() -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """One automaton that runs all transducers side by side: next state by state and symbol, and the parts' states."""
    states = list(product(*(range(1 + max(p.values())) for p in PARTS)))
    number = {s: i for i, s in enumerate(states)}
    table = [[number[tuple(p.get((at, symbol), at) for p, at in zip(PARTS, state))] for symbol in range(6)] for state in states]
    return np.array(table), states


def clause_kind(state: tuple[int, ...]) -> str | None:
    """What a clause that ends in ``state`` amounts to."""
    insulted, threatened, targeted, negated, reported = state
    if not insulted and threatened < 2:
        return None
    return " ".join(["reported"] * reported + ["negated"] * (negated == 2) + ["insult" if insulted else "threat"] + ["at a target"] * (targeted and insulted))


class ClauseGrammar:
    """Finds toxic clauses and weighs them."""

    def __init__(self):
        self.table, states = composed()
        self.kinds = [clause_kind(s) for s in states]
        self.stems: dict[int, str] = {}
        self.weights = dict.fromkeys(filter(None, self.kinds), 0.5)
        self.base = 0.0
        given = [(w, symbol) for symbol, words in WORDS.items() for w in words.split()]
        data = "\n".join(w for w, _ in given).encode()
        hashes = letter_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[3]
        self.given = dict(zip(hashes.tolist(), (s for _, s in given)))

    def _symbols(self, codes, starts, ends, hashes) -> np.ndarray:
        """The symbol of each word."""
        distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.array([*self.given], np.uint64)
        out = np.zeros(len(distinct), np.int64)
        for at in np.flatnonzero(np.isin(distinct, known)).tolist():
            out[at] = self.given[int(distinct[at])]
        if self.stems:
            known, hashed = np.sort(np.array([*self.stems], np.uint64)), range_hashes(codes)
            for k in sorted({len(s) for s in self.stems.values()}):
                long = np.flatnonzero(ends[where] - starts[where] >= k)
                found = hashed(starts[where[long]], starts[where[long]] + k)
                near = known[np.minimum(np.searchsorted(known, found), len(known) - 1)]
                out[long[near == found]] = INSULT
        return out[back]

    def clauses(self, column: pa.Array) -> Iterator[Counter]:
        """For each text how often each kind of clause occurs in it."""
        ends_clause = np.zeros(0x110000, bool)
        ends_clause[[ord(c) for c in ".!?;:\n|"]] = True
        for first, end, data, offsets in slices(column):
            codes, starts, ends, hashes, at = letter_words(data, offsets)
            found = [Counter() for _ in range(first, end)]
            if len(starts):
                symbols = self._symbols(codes, starts, ends, hashes)
                clause = np.cumsum(ends_clause[codes])[starts]
                row = np.repeat(np.arange(end - first), np.diff(at))
                fresh = np.concatenate(([True], (clause[1:] != clause[:-1]) | (row[1:] != row[:-1])))
                begins = np.flatnonzero(fresh)
                of = np.cumsum(fresh) - 1
                # A clause without an insult or a threat matches nothing, whatever else is in it.
                for c in np.unique(of[(symbols == INSULT) | (symbols == THREAT)]).tolist():
                    a, b = begins[c], begins[c + 1] if c + 1 < len(begins) else len(starts)
                    state = 0
                    for symbol in symbols[a:b][symbols[a:b] > 0].tolist():
                        state = self.table[state, symbol]
                    if kind := self.kinds[state]:
                        found[row[a]][kind] += 1
            yield from found

    def score(self, clauses: Counter) -> float:
        clean = 1 - self.base
        for kind, count in clauses.items():
            clean *= (1 - self.weights[kind]) ** count
        return 1 - clean

    def fit(self, texts: Sequence[str], toxic: Sequence[int]) -> ClauseGrammar:
        """Learn the stems of insults, then how sure each kind of clause makes it that a text is toxic."""
        column, toxic = pa.array(texts, pa.string()), np.array(toxic, bool)
        if not toxic.any() or toxic.all():
            return self
        self._learn_stems(column, toxic)
        found = list(self.clauses(column))
        # Texts with one kind of clause tell what it says; toxic and clean texts count alike.
        share = toxic.mean()
        for kind in self.weights:
            with_it = np.array([kind in c for c in found])
            bad, good = (with_it & toxic).sum() / share, (with_it & ~toxic).sum() / (1 - share)
            self.weights[kind] = float((bad + 1) / (bad + good + 2))
        without = np.array([not c for c in found])
        self.base = float(min(0.25, (without & toxic).sum() / max(1, without.sum())))
        return self

    def _learn_stems(self, column: pa.Array, toxic: np.ndarray) -> None:
        """Stems (beginnings of words) that toxic texts have and others, but for a few, have not.

        A stem counts once in a text, and once between the same two words: else
        every word of a toxic text with many copies would look like an insult.
        """
        odd = np.uint64(0x9E3779B97F4A7C15)
        seen, between, bad, names = [], [], [], {}
        for first, end, data, offsets in slices(column):
            codes, starts, ends, hashes, at = letter_words(data, offsets)
            row = np.repeat(np.arange(first, end), np.diff(at))
            around = np.concatenate((hashes[:1], hashes[:-1])) * np.uint64(3) + np.concatenate((hashes[1:], hashes[-1:]))
            hashed = range_hashes(codes)
            for k in STEM_LETTERS:
                long = np.flatnonzero(ends - starts >= k)
                stems = hashed(starts[long], starts[long] + k)
                _, once = np.unique(stems ^ (row[long].astype(np.uint64) * odd), return_index=True)
                seen.append(stems[once])
                between.append(around[long[once]])
                bad.append(toxic[row[long[once]]])
                once = once[bad[-1]]
                names.update(zip(stems[once].tolist(), (codes[s : s + k].tobytes() for s in starts[long[once]].tolist())))
        seen, between, bad = map(np.concatenate, (seen, between, bad))
        _, once = np.unique(seen ^ (between * odd), return_index=True)
        stems, back = np.unique(seen[once], return_inverse=True)
        bad, every = np.bincount(back, bad[once]), np.bincount(back)
        share = toxic.mean()
        # Chance of so many toxic texts among those with the stem, over all stems as frequent (Chernoff's bound).
        rate = np.clip(bad / every, 1e-9, 1 - 1e-9)
        unlikely = every * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
        as_frequent = len(every) - np.searchsorted(np.sort(every), every)
        good = np.flatnonzero((rate > 0.97) & (unlikely > np.log(as_frequent / CHANCE)))
        named = {i: names[int(stems[i])].decode("utf-32-le") for i in good.tolist()}
        # Of stems that begin alike the surest stands for all, in the longest form that nearly all its texts have.
        for at in sorted(named, key=lambda i: (-unlikely[i], named[i])):
            if not any(named[at].startswith(x) or x.startswith(named[at]) for x in self.stems.values()):
                at = max((i for i, x in named.items() if x.startswith(named[at]) and bad[i] >= 0.95 * bad[at]), key=lambda i: len(named[i]))
                self.stems[int(stems[at])] = named[at]


def fit_grammar(docs: DataFrame, labels: DataFrame, labelled: Column, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> ClauseGrammar:
    """Fit a grammar on ``sample_texts`` of the labelled texts where ``labelled`` holds, chosen by a hash of the key.

    Null texts and labels don't count. If all labels are equal or there are
    none, only the given words of threats match.
    """
    chosen = (labels.where(labelled & F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
              .withColumn("draw", F.xxhash64(F.col(key), F.lit("toxicity sample"))).orderBy("draw", "label").limit(sample_texts))
    rows = docs.select(key, F.col(text).alias("text")).where(F.col("text").isNotNull()).join(F.broadcast(chosen), key).select("draw", "text", "label").collect()
    rows.sort()
    return ClauseGrammar().fit([r.text for r in rows], [r.label for r in rows])


def score_toxicity(docs: DataFrame, grammar: ClauseGrammar, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, score (0 to 1) and the kinds of toxic clauses found.

    Null and empty texts have no clauses and get the lowest score. Repeated rows
    give repeated results; other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = list(model.value.clauses(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(model.value.score, found), pa.float64()), pa.array([sorted(c) for c in found], pa.list_(pa.string()))], [key, "score", "clauses"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string").alias("text")).mapInArrow(score, f"`{key}` {kind}, score double, clauses array<string>")
