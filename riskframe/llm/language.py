"""Identify the language of each word of a text with a linear-chain conditional random field.

Texts mix languages, so words are labelled one by one. What a word looks like
(its beginning, its end, the letter pairs and triples in it and the word as a
whole) gives a score for each language; learned transitions say how likely the
language changes from one word to the next. Forward-backward then gives the
probability of each language for each word, in the light of all others. A
text's language is the one that takes the largest share of its words.

The field is fitted on a bounded sample of the texts of every language, cut into passages and
spliced, so that it sees changes of language whose place is known.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.llm.pieces import LETTER, character_classes, character_ranges
from riskframe.llm.words import mixed, power_tables, slices, small_batches
from riskframe.operators.cumulative import small_side

# Labelled texts of each language that a model is fitted on, and the words taken from all of them at most (but a passage of each language).
TEXTS_EACH = 100
SAMPLE_WORDS = 100_000
FEATURE_BITS = 18
PASSAGE_WORDS = 40
ROUNDS = 25
UNKNOWN = "und"


@lru_cache(maxsize=1)
def small_letters() -> np.ndarray:
    """For each code point that of its small letter."""
    out = np.arange(0x110000, dtype=np.uint32)
    for characters in character_ranges():
        for c in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
            if len(c.lower()) == 1:
                out[ord(c)] = ord(c.lower())
    return out


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of a slice in small letters, its words (runs of letters) as starts, ends and hashes, and each row's first word."""
    codes = small_letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    rows = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    n = len(codes)
    cut = np.zeros(n + 1, bool)
    cut[rows] = True
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = character_classes()[codes] == LETTER
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return codes, starts, ends, range_hashes(codes)(starts, ends), np.searchsorted(starts, rows)


def range_hashes(codes: np.ndarray):
    """A function that gives the hashes of ranges (starts, ends) of ``codes``."""
    powers, inverses = power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return lambda a, b: mixed((sums[b] - sums[a]) * inverses[a])


def word_features(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kind by kind, (word numbers in order, feature numbers): a word may have none or several of a kind."""
    def numbered(hashes: np.ndarray, kind: int) -> np.ndarray:
        return ((hashes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)

    sizes = ends - starts
    hashed = range_hashes(codes)
    words = np.arange(len(starts))
    yield words, numbered(hashed(starts, ends), 0)
    for k in (1, 2, 3):
        long = words[sizes >= k]
        yield long, numbered(hashed(starts[long], starts[long] + k), k)
        yield long, numbered(hashed(ends[long] - k, ends[long]), 3 + k)
    for k in (2, 3):
        count = np.maximum(sizes - k + 1, 0)
        of = np.repeat(words, count)
        at = np.arange(len(of)) + np.repeat(starts - np.cumsum(count) + count, count)
        yield of, numbered(hashed(at, at + k), 5 + k)


def run_chain(emission: np.ndarray, fresh: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """v[t] = (v[t-1] @ transition) * emission[t], starting anew at ``fresh`` words; each v sums to 1.

    The steps are linear, so the chain is cut into as many pieces as each has
    steps. All pieces advance together, first to learn what each does to any
    vector that enters it, then with the vectors that do enter.
    """
    n, k = emission.shape
    steps = int(np.ceil(np.sqrt(max(n, 1))))
    pieces = -(-n // steps)
    pad = pieces * steps - n
    e = np.concatenate((emission, np.ones((pad, k), emission.dtype))).reshape(pieces, steps, k)
    new = np.concatenate((fresh, np.zeros(pad, bool))).reshape(pieces, steps)
    e, new = np.ascontiguousarray(e.swapaxes(0, 1)), new.T
    effect = np.tile(np.eye(k, dtype=emission.dtype), (pieces, 1))  # k rows for each piece
    whole = np.ones(k, emission.dtype)
    for t in range(steps):
        effect = effect @ transition
        if new[t].any():
            effect.reshape(pieces, k, k)[new[t]] = 1
        effect = effect.reshape(pieces, k, k) * e[t, :, None, :]
        effect /= (effect.reshape(-1, k) @ whole).reshape(pieces, k).max(1)[:, None, None]
        effect = effect.reshape(-1, k)
    effect = effect.reshape(pieces, k, k)
    enters = np.empty((pieces, k), emission.dtype)
    v = np.full(k, 1 / k, emission.dtype)
    for p in range(pieces):
        enters[p] = v
        v = v @ effect[p]
        v /= v.sum()
    out = np.empty_like(e)
    v = enters
    for t in range(steps):
        v = v @ transition
        v[new[t]] = 1
        v *= e[t]
        v /= (v @ whole)[:, None]
        out[t] = v
    return out.swapaxes(0, 1).reshape(-1, k)[:n]


def softened(scores: np.ndarray) -> np.ndarray:
    return np.maximum(np.exp(scores - scores.max(1, keepdims=True)), 1e-12)


class LanguageField:
    """Linear-chain conditional random field over the words of texts."""

    def __init__(self, languages: Sequence[str]):
        self.languages = list(languages)
        self.weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
        self.transitions = np.eye(len(languages), dtype=np.float32) * 3

    def _emissions(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What the looks of each word say for each language, up to a factor."""
        scores = np.zeros((len(starts), len(self.languages)), np.float32)
        for words, features in word_features(codes, starts, ends):
            if len(words):
                first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
                found = self.weights[features]
                scores[words[first]] += np.add.reduceat(found, first, 0) if len(first) < len(words) else found
        return softened(scores)

    def _both_ways(self, emission: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward vectors, backward vectors with the word's own emission, and the words' probabilities."""
        change = np.exp(self.transitions - self.transitions.max())
        last = np.append(fresh[1:], True)
        forward = run_chain(emission, fresh, change)
        backward = run_chain(emission[::-1], last[::-1], change.T)[::-1]
        each = forward * backward / emission
        return forward, backward, each / each.sum(1, keepdims=True)

    def fit(self, texts: Sequence[str], labels: Sequence[str], rounds: int = ROUNDS, seed: int = 7) -> LanguageField:
        """Maximise the likelihood of the labels by full-batch Adam steps."""
        column, known = pa.array(texts, pa.string()), np.array([self.languages.index(x) for x in labels])
        codes, starts, ends, hashes, row, shift = [], [], [], [], [], 0
        for first, end, data, offsets in slices(column):
            c, s, e, h, at = letter_words(data, offsets)
            codes.append(c)
            starts.append(s + shift)
            ends.append(e + shift)
            hashes.append(h)
            row.append(np.repeat(np.arange(first, end), np.diff(at)))
            shift += len(c)
        codes, starts, ends, hashes, row = map(np.concatenate, (codes, starts, ends, hashes, row))
        if not len(starts):
            return self
        # Passages in random order: neighbours are often of different languages.
        passage = np.cumsum(np.concatenate(([0], (row[1:] != row[:-1]).astype(int)))) * (1 << 32) + np.arange(len(row)) // PASSAGE_WORDS
        _, passage = np.unique(passage, return_inverse=True)
        random = np.random.default_rng(seed)
        place = random.permutation(passage.max() + 1)
        language = np.zeros(len(place), np.int64)
        language[passage] = known[row]
        # Languages take turns, so that none is crowded out when there are too many words.
        by_language = np.lexsort((place, language))
        turn = np.zeros(len(place), np.int64)
        turn[by_language] = np.arange(len(place)) - np.searchsorted(language[by_language], language[by_language])
        taken = np.lexsort((place[passage], turn[passage]))[: max(SAMPLE_WORDS, len(self.languages) * PASSAGE_WORDS)]
        order = taken[np.argsort(place[passage[taken]], kind="stable")]
        truth = known[row[order]]
        distinct, where, word = np.unique(hashes[order], return_index=True, return_inverse=True)
        where = order[where]
        word_of, features = map(np.concatenate, zip(*word_features(codes, starts[where], ends[where])))
        by_feature = np.argsort(features, kind="stable")
        used, used_at = np.unique(features[by_feature], return_index=True)
        word_of, features = word_of[by_feature], features[by_feature]
        order_of = np.argsort(word_of, kind="stable")
        word_first = np.searchsorted(word_of[order_of], np.arange(len(distinct)))
        fresh = np.arange(len(order)) % (8 * PASSAGE_WORDS) == 0
        k, n = len(self.languages), len(order)
        pairs = np.zeros((k, k))
        np.add.at(pairs, (truth[:-1][~fresh[1:]], truth[1:][~fresh[1:]]), 1)
        m = [np.zeros((len(used), k), np.float32), np.zeros((k, k), np.float32)]
        v = [x.copy() for x in m]
        by_word = np.argsort(word, kind="stable")
        word_at = np.searchsorted(word[by_word], np.arange(len(distinct)))
        for step in range(1, rounds + 1):
            emission = softened(np.add.reduceat(self.weights[features[order_of]], word_first, 0))[word]
            forward, backward, each = self._both_ways(emission, fresh)
            error = -each
            error[np.arange(n), truth] += 1
            error = np.add.reduceat(error[by_word], word_at, 0)
            change = np.exp(self.transitions - self.transitions.max())
            a, b = forward[:-1][~fresh[1:]], backward[1:][~fresh[1:]]
            total = ((a @ change) * b).sum(1, keepdims=True)
            slopes = [np.add.reduceat(error[word_of], used_at, 0) - 0.5 * self.weights[used], pairs - change * ((a / total).T @ b) - 0.5 * self.transitions]
            for i, slope in enumerate(slopes):
                m[i] = 0.9 * m[i] + 0.1 * slope
                v[i] = 0.99 * v[i] + 0.01 * slope**2
                move = 0.15 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.99**step)) + 1e-3)
                if i:
                    self.transitions = (self.transitions + move).astype(np.float32)
                else:
                    self.weights[used] += move
        return self

    def shares(self, column: pa.Array) -> Iterator[np.ndarray]:
        """For each text the languages' shares of its words; zeros for a text without letters."""
        for first, end, data, offsets in slices(column):
            codes, starts, ends, hashes, at = letter_words(data, offsets)
            out = np.zeros((end - first, len(self.languages)))
            if len(starts) and self.languages:
                _, where, word = np.unique(hashes, return_index=True, return_inverse=True)
                emission = self._emissions(codes, starts[where], ends[where])[word]
                fresh = np.zeros(len(starts) + 1, bool)
                fresh[at] = True
                full = at[1:] > at[:-1]
                each = self._both_ways(emission, fresh[:-1])[2]
                out[full] = np.add.reduceat(each.astype(np.float64), at[:-1][full], 0) / np.diff(at)[full, None]
            yield from out


def fit_languages(docs: DataFrame, labelled: Column, key: str = "doc_id", text: str = "text", lang: str = "lang", texts_each: int = TEXTS_EACH) -> LanguageField:
    """Fit a field on up to ``texts_each`` texts of every language in the rows where ``labelled`` holds, chosen by a hash.

    Only rows with a text and a language count, and repeated rows count once.
    Without any, the field knows no language and calls every text unknown.
    """
    rows = (docs.where(labelled & F.col(lang).isNotNull() & F.col(text).isNotNull())
            .select(F.xxhash64(F.col(key), F.col(text), F.lit("language sample")).alias("draw"), F.col(lang).alias("lang"), F.col(text).alias("text")))
    # About twice as many are drawn, as the numbers are estimates; a language with few texts gives them all.
    parts = rows.groupBy("lang").agg((2 * texts_each / F.approx_count_distinct("draw")).alias("part"))
    drawn = rows.join(small_side(saved(parts, "languages")), "lang").where(F.col("draw") / 2.0**64 + 0.5 < F.col("part"))
    texts: dict[str, list[str]] = {}
    for r in sorted(drawn.groupBy("lang", "draw").agg(F.min("text").alias("text")).collect(), key=lambda r: (r.lang, r.draw)):
        if len(texts.setdefault(r.lang, [])) < texts_each:
            texts[r.lang].append(r.text)
    field = LanguageField(list(texts))
    return field.fit([t for of in texts.values() for t in of], [x for x, of in texts.items() for _ in of]) if texts else field


def identify_languages(docs: DataFrame, field: LanguageField, key: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs``: key, the columns ``keep``, lang_pred and score (its share of the words, 0 to 1).

    Texts that are null or have no letter get ``und`` and 0. Equal shares go to
    the language that comes first in the alphabet. Repeated rows give repeated
    results; other columns are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.value.languages, UNKNOWN]
        for batch in small_batches(batches):
            found, scores = [], []
            for shares in model.value.shares(batch.column(batch.num_columns - 1)):
                best = int(shares.argmax()) if shares.any() else -1
                found.append(names[best])
                scores.append(min(1.0, float(shares[best])) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "lang_pred", "score"])

    kept = docs.select(key, *keep, F.col(text).cast("string").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(identify, f"{schema}, lang_pred string, score double")
