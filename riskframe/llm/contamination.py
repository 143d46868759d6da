"""Find benchmark passages in training texts and cut them out.

The words of all benchmark items go into one generalised suffix automaton.
Each training text is streamed through it word by word; the automaton's state
gives the longest benchmark passage that ends at the word. Where that passage
is as long as a window (13 words, or the whole of a shorter item), the words of
the window are *hit*.

Most text is far from any benchmark. Two neighbouring words that never stand
side by side in an item end every match longer than one word, so a vectorised
look-up of word pairs first cuts a text into stretches, and only stretches as
long as the shortest window are streamed. That skips no window.

The automaton lives in flat arrays, with words as numbers, and takes a few bytes
for each byte of item text. Items beyond ``part_bytes`` are dealt over several
automata, and the texts pass through one after the other, so neither a task nor
the Spark driver holds more than one of them.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.llm.words import ALPHANUMERIC, sequence_hashes, slices, small_batches, word_hashes

WINDOW = 13
# Item text in one automaton: it takes about 8 bytes for each byte of text, and 60 while it is built.
PART_BYTES = 8 << 20


class _Growing:
    """A generalised suffix automaton while items are added.

    Nearly all states lead on by a single word, which stands in two arrays;
    only the others have a dictionary.
    """

    def __init__(self):
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.word, self.to = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {}

    def after(self, state: int, word: int) -> int:
        """The state behind ``state`` and ``word``, or -1."""
        if self.word[state] == word:
            return self.to[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _new(self, length: int, link: int) -> int:
        for column, value in ((self.length, length), (self.link, link), (self.word, -1), (self.to, -1)):
            column.append(value)
        return len(self.link) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state of the passages at ``q`` that are no longer than those at ``p`` with ``word``."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, self.link[q])
        self.word[copy], self.to[copy] = self.word[q], self.to[q]
        if q in self.more:
            self.more[copy] = dict(self.more[q])
        self.link[q] = copy
        while p >= 0 and self.after(p, word) == q:
            self.lead(p, word, copy)
            p = self.link[p]
        return copy

    def extend(self, last: int, word: int) -> int:
        """Add ``word`` behind the item prefix at state ``last``."""
        if (q := self.after(last, word)) >= 0:
            return self._split(last, word, q)
        state, p = self._new(self.length[last] + 1, 0), last
        while p >= 0 and (q := self.after(p, word)) < 0:
            self.lead(p, word, state)
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, word, q)
        return state


class PassageAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    ``items`` are (item id, text). A word is known by the rank of its 64-bit
    hash among those of all item words. Windows are sorted by the state that
    holds them and their length, each beside the items in which it occurs.
    """

    def __init__(self, items: Sequence[tuple[object, str]], window: int = WINDOW):
        self.window = window
        self.names = [str(item) for item, _ in items]
        found, sizes = [np.zeros(0, np.uint64)], []
        for _, _, data, offsets in slices(pa.array([text or "" for _, text in items], pa.string())):
            _, _, hashes, at = word_hashes(data, offsets, ALPHANUMERIC)
            found.append(hashes)
            sizes.extend(np.diff(at).tolist())
        hashes = np.concatenate(found)
        ends = np.cumsum([0, *sizes])
        inner = np.ones(max(0, len(hashes) - 1), bool)
        inner[ends[(ends > 0) & (ends < len(hashes))] - 1] = False
        self.pairs = np.unique(sequence_hashes(hashes, 2)[inner])
        self.singles = np.unique(hashes[ends[:-1][np.diff(ends) == 1]])
        self.shortest = min([window, *(n for n in sizes if n)])
        self.has_short = self.shortest < window
        self.words, numbers = np.unique(hashes, return_inverse=True)
        texts = [numbers[a:b].tolist() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

        growing = _Growing()
        for text in texts:
            last = 0
            for word in text:
                last = growing.extend(last, word)
        self.link, self.length = growing.link, growing.length
        first = np.flatnonzero(np.frombuffer(growing.word, np.int32) >= 0)
        rest = np.array([(s, w, to) for s, onward in growing.more.items() for w, to in onward.items()], np.int64).reshape(-1, 3)
        keys = np.concatenate((first * len(self.words) + np.frombuffer(growing.word, np.int32)[first], rest[:, 0] * len(self.words) + rest[:, 1]))
        to = np.concatenate((np.frombuffer(growing.to, np.int32)[first], rest[:, 2].astype(np.int32)))
        order = np.argsort(keys)
        self.steps, self.targets = array("q", keys[order].tobytes()), array("i", to[order].tobytes())

        at, owners = array("q"), array("i")
        for item, text in enumerate(texts):
            size, state, length = min(window, len(text)), 0, 0
            for word in text:
                state, length = self.step(state, length, word)
                # A short item is a window only as a whole.
                if length >= size:
                    at.append(self._holding(state, size) * (window + 1) + size)
                    owners.append(item)
        both = np.unique(np.array([at, owners], np.int64), axis=1)
        self.windows, self.owners = array("q", both[0].tobytes()), array("i", both[1].astype(np.int32).tobytes())

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest passage that ends at the next ``word``; words of no item are -1."""
        while word >= 0 and state >= 0:
            key = state * len(self.words) + word
            i = bisect_left(self.steps, key)
            if i < len(self.steps) and self.steps[i] == key:
                return self.targets[i], length + 1
            state = self.link[state]
            length = self.length[state] if state >= 0 else 0
        return 0, 0

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a passage at ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _windows_at(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """(size, position in ``windows``) of the windows that end a passage of ``length`` words at ``state``, longest first."""
        if length >= self.window:
            state = self._holding(state, self.window)
        while state > 0:
            low = state * (self.window + 1)
            i = bisect_left(self.windows, low + min(length, self.window) + 1) - 1
            while i >= 0 and self.windows[i] > low:
                size = self.windows[i] - low
                yield size, i
                i -= 1
            if not self.has_short:
                return
            state = self.link[state]

    def hits(self, words: Sequence[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (start, end) covered by windows in ``words``, and the items of those windows."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        state = length = 0
        for i, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            if length < self.shortest:
                continue
            longest = 0
            for size, at in self._windows_at(state, length):
                items.add(self.owners[at])
                longest = max(longest, size)
            if longest:
                start = i - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        return spans, {self.names[item] for item in items}

    def numbered(self, hashes: np.ndarray) -> list[int]:
        """The number of each word, -1 for words of no item."""
        if not len(self.words):
            return [-1] * len(hashes)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1).tolist()

    def scan(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], list[tuple[int, int]], set[str]]]:
        """For each text: number of words, hit word ranges, the same as byte ranges, and items."""
        for first, end, data, offsets in slices(column):
            starts, ends, hashes, at = word_hashes(data, offsets, ALPHANUMERIC)
            # joined[i]: words i and i + 1 are neighbours in some item, and in one text here.
            joined = _among(sequence_hashes(hashes, 2), self.pairs) if len(hashes) > 1 else np.zeros(0, bool)
            joined[at[(at > 0) & (at < len(hashes))] - 1] = False
            cuts = np.concatenate(([0], np.flatnonzero(~joined) + 1, [len(hashes)])) if len(hashes) else np.zeros(1, np.int64)
            long = np.diff(cuts) >= self.shortest
            if self.shortest == 1:
                alone = np.diff(cuts) == 1
                long[alone] = _among(hashes[cuts[:-1][alone]], self.singles)
            found: dict[int, tuple[list, list, set]] = {}
            for a, b in zip(cuts[:-1][long].tolist(), cuts[1:][long].tolist()):
                spans, items = self.hits(self.numbered(hashes[a:b]))
                if spans:
                    row = int(np.searchsorted(at, a, "right")) - 1
                    of = found.setdefault(row, ([], [], set()))
                    of[0].extend((a + s - int(at[row]), a + e - int(at[row])) for s, e in spans)
                    of[1].extend((int(starts[a + s] - offsets[row]), int(ends[a + e - 1] - offsets[row])) for s, e in spans)
                    of[2].update(items)
            sizes = np.diff(at).tolist()
            for row in range(end - first):
                yield (sizes[row], *found.get(row, ([], [], set())))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    # A bit table on the low 20 bits rules out nearly all values before the search.
    seen = np.zeros(1 << 20, bool)
    low = np.uint64((1 << 20) - 1)
    seen[known & low] = True
    out = seen[values & low]
    maybe = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    out[maybe] = known[at] == values[maybe]
    return out


def benchmark_automata(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES) -> Iterator[PassageAutomaton]:
    """The automata of ``items``, built one by one, each over about ``part_bytes`` of text; at least one, if there are no items."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 + size // part_bytes
    named = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).cast("string").alias("text"))
    for part in range(parts):
        rows = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        yield PassageAutomaton(sorted((str(i), t or "") for i, t in rows), window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", keep: Sequence[str] = (), part_bytes: int = PART_BYTES) -> DataFrame:
    """Per row of ``docs``: its key, the columns ``keep``, n_words, n_hit, sorted item ids, and clean_text without hit spans.

    Null and empty texts have no words and no hits; their text comes back as
    it was. Repeated rows give repeated results, other columns are left out.
    Items without words match nothing; equal items are all named. Each further
    ``part_bytes`` of items take another pass over the texts.
    """
    context = docs.sparkSession.sparkContext
    columns = docs.select(key, *keep).schema.fields
    named = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    # Hit words are kept as (first word, end, first byte, end) of each range, one after the other.
    found = docs.select(key, *keep, F.lit(None).cast("array<long>").alias("_ranges"), F.lit(None).cast("array<string>").alias("_items"), F.col(text).cast("string").alias("_text"))
    automata = benchmark_automata(items, window=window, part_bytes=part_bytes)
    automaton = next(automata)
    while automaton is not None:
        upcoming = next(automata, None)
        search = _search(context.broadcast(automaton), last=upcoming is None)
        if upcoming is None:
            return found.mapInArrow(search, f"{named}, n_words long, n_hit long, items array<string>, clean_text string")
        found = saved(found.mapInArrow(search, f"{named}, _ranges array<long>, _items array<string>, _text string"), "passages")
        automaton = upcoming


def _search(automaton: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what ``automaton`` finds to earlier ranges and items; the last search turns them into results."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            *kept, ranges, names, texts = batch.columns
            n_words, all_ranges, all_items = [], [], []
            for (words, spans, cuts, items), before, known in zip(automaton.value.scan(texts), ranges.to_pylist(), names.to_pylist()):
                n_words.append(words)
                new = [(*span, *cut) for span, cut in zip(spans, cuts)]
                all_ranges.append(_merged([*new, *zip(*[iter(before)] * 4)]) if before else new)
                all_items.append(sorted(items.union(known or ())))
            listed = pa.array(all_items, pa.list_(pa.string()))
            if last:
                n_hit = [sum(r[1] - r[0] for r in of) for of in all_ranges]
                clean = [_without(texts[row].as_py(), [r[2:] for r in of]) if of else None for row, of in enumerate(all_ranges)]
                untouched = pa.array([not of for of in all_ranges], pa.bool_())
                results = {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "items": listed,
                           "clean_text": pa.compute.if_else(untouched, texts, pa.array(clean, pa.string()))}
            else:
                flat = [[x for r in of for x in r] for of in all_ranges]
                results = {"_ranges": pa.array(flat, pa.list_(pa.int64())), "_items": listed, "_text": texts}
            yield pa.RecordBatch.from_arrays([*kept, *results.values()], [*batch.schema.names[:-3], *results])

    return search


def _merged(ranges: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``ranges`` in order, with those that meet or overlap joined."""
    out: list[tuple[int, int, int, int]] = []
    for start, end, first, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            a, b, c, d = out.pop()
            start, end, first, stop = a, max(b, end), c, max(d, stop)
        out.append((start, end, first, stop))
    return out


def _without(text: str, cuts: list[tuple[int, int]]) -> str:
    """``text`` without the given byte ranges."""
    raw, out, at = text.encode(), [], 0
    for start, end in cuts:
        out.append(raw[at:start])
        at = end
    return b"".join([*out, raw[at:]]).decode()


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` is hit."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def item_digest(items: Column) -> Column:
    """SHA-256 of the comma-joined item ids."""
    return F.sha2(F.concat_ws(",", items), 256)
