"""Finding benchmark passages in training documents with an FM-index per shard.

A shard is one batch of documents. Its words become symbols, its suffixes are sorted, and
the symbol before each suffix goes into a wavelet tree. A phrase is then found from its last
word to its first by two ranks a word, and its places follow from sampled suffix positions.
Overlapping places are merged to spans.

Only words that occur in benchmark items are symbols; other words end a suffix. Stretches
of symbols shorter than the shortest phrase can't hold one and aren't indexed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.store import Shared

WINDOW = 13
# Benchmark text of so many bytes is broadcast at a time; a larger benchmark takes more passes.
PASS_BYTES = 16_000_000
# A shard's index holds about so many words.
SHARD_WORDS = 2_000_000
# One suffix position in so many is kept.
SAMPLED = 8

_WORD_BYTES = bytes((c + 32 if 65 <= c <= 90 else c) if chr(c).isalnum() or c >= 128 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WaveletTree:
    """Ranks of symbols in a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, bool)),
                                 bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, int((~ones).sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``at``."""
        start = np.zeros_like(at)
        for bit, packed, counts, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            a, s = self._ones(packed, counts, at), self._ones(packed, counts, start)
            at, start = np.where(one, zeros + a, at - a), np.where(one, zeros + s, start - s)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        found = np.zeros_like(at)
        for bit, packed, counts, zeros in self.levels:
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            a = self._ones(packed, counts, at)
            found += one * (1 << bit)
            at = np.where(one, zeros + a, at - a)
        return found


class PhraseIndex:
    """FM-index of a sequence of symbols from 1 in which 0 separates stretches and comes last."""

    def __init__(self, text: np.ndarray, alphabet: int):
        n = len(text)
        ends = text == 0
        # Separators are all different, in text order, so no suffix equals another.
        rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + text)
        step = 1
        order = np.argsort(rank, kind="stable")
        while True:
            ordered = rank[order]
            fresh = np.append(True, ordered[1:] != ordered[:-1])
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(fresh) - 1
            if fresh.all():
                break
            following = np.zeros(n, np.int64)
            following[:-step] = rank[step:]
            rank, step = rank * n + following, step * 2
            order = np.argsort(rank, kind="stable")
        before = text[order - 1]
        self.tree = WaveletTree(before, max(1, int(alphabet).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet + 1))])
        # Stretch starts are always kept: there is no way back over a separator.
        self.kept = (order % SAMPLED == 0) | (before == 0)
        self.kept_before = np.cumsum(self.kept) - self.kept
        self.positions = order[self.kept]

    def find(self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of all places of the phrases, which are stretches of ``source``."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.first[-1])
        live = np.arange(len(starts))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = live[(lengths[live] >= back) & (low[live] < high[live])]
            symbol = source[starts[live] + lengths[live] - back]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
            # Finished phrases leave the loop with their range; the others go on.
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(starts)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        place, steps = np.full(len(row), -1), np.zeros(len(row), np.int64)
        walking = np.arange(len(row))
        while len(walking):
            at = row[walking]
            known = self.kept[at]
            done = walking[known]
            place[done] = self.positions[self.kept_before[row[done]]] + steps[done]
            walking, at = walking[~known], at[~known]
            symbol = self.tree.symbol(at)
            row[walking] = self.first[symbol] + self.tree.rank(symbol, at)
            steps[walking] += 1
        return phrase, place


@dataclass
class Phrases:
    """Distinct windows of benchmark items, and the items each belongs to.

    ``source`` holds the items' words as symbols, one item after the other, and a phrase is a
    start and a length in it. The owners of phrase p are ``owners[owner_start[p]:owner_start[p + 1]]``.
    """

    symbols: dict[bytes, int]
    source: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owner_start: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: Iterable[tuple[int, str | None]], window: int = WINDOW) -> Phrases:
        """Every run of ``window`` words; an item of fewer words, but not none, is one phrase."""
        symbols: dict[bytes, int] = {}
        texts, keys = [np.zeros(0, np.int32)], []
        for item, text in items:
            words = words_of(text)
            texts.append(np.fromiter((symbols.setdefault(w, len(symbols) + 1) for w in words), np.int32, len(words)))
            keys.append(item)
        source, sizes = np.concatenate(texts), np.array([len(t) for t in texts[1:]], np.int64)
        windows = np.maximum(sizes - window + 1, np.minimum(sizes, 1))
        owner = np.repeat(np.arange(len(sizes)), windows)
        starts = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows - np.cumsum(sizes) + sizes, windows)
        lengths = np.minimum(sizes, window)[owner]
        # Number the distinct windows, one word longer in each step; 0 stands behind a short item.
        number = np.zeros(len(starts), np.int64)
        for k in range(int(lengths.max(initial=0))):
            word = np.where(k < lengths, source[np.minimum(starts + k, len(source) - 1)], 0)
            number = np.unique(number * (len(symbols) + 1) + word, return_inverse=True)[1]
        _, example = np.unique(number, return_index=True)
        known, place = np.unique(np.array(keys, np.int64), return_inverse=True)
        pairs = np.unique(number * max(len(known), 1) + place[owner])
        phrase, item = np.divmod(pairs, max(len(known), 1))
        return cls(symbols, source, starts[example], lengths[example],
                   np.searchsorted(phrase, np.arange(len(example) + 1)), known[item])

    def search(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, document, word) of each place in a shard; ``words`` are documents as symbols."""
        nothing = (np.zeros(0, np.int64),) * 3
        if not len(self.starts) or not words:
            return nothing
        text = np.concatenate([np.append(w, 0) for w in words])
        edge = np.flatnonzero(np.diff(np.concatenate([[0], text != 0, [0]])))
        starts, ends = edge[::2], edge[1::2]
        long_enough = ends - starts >= self.lengths.min()
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts):
            return nothing
        # Each kept stretch with the separator after it.
        size = ends - starts + 1
        source = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
        phrase, place = PhraseIndex(text[source], len(self.symbols)).find(
            self.source, self.starts, self.lengths)
        first_word = np.cumsum([0, *(len(w) + 1 for w in words)])
        at = source[place]
        document = np.searchsorted(first_word, at, "right") - 1
        return phrase, document, at - first_word[document]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Spans joined where they overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    fresh = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return starts[fresh].tolist(), ends[np.append(fresh[1:], True)[:len(ends)]].tolist()


def _shards(texts: pd.Series, symbols: dict[bytes, int]):
    """(first row, documents as symbols) for runs of about ``SHARD_WORDS`` words."""
    first, held, count = 0, [], 0
    for row, text in enumerate(texts):
        words = words_of(text)
        held.append(np.fromiter((symbols.get(w, 0) for w in words), np.int64, len(words)))
        count += len(words)
        if count >= SHARD_WORDS:
            yield first, held
            first, held, count = row + 1, [], 0
    if held:
        yield first, held


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids``, ``hit_starts`` and ``hit_ends``.

    ``item_ids`` are the items that have a phrase in the document, without repeats. The hits
    are merged spans of words, start included and end not, and ``n_hit`` counts their words.
    Null texts have no words. Null item keys and items without words take no part; rows that
    repeat an item key add to one item. Existing columns of these names are replaced; rows
    are neither dropped nor merged.
    """
    spark = docs.sparkSession
    usable = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    size = usable.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // PASS_BYTES))
    fields = "n_words int, n_hit int, item_ids array<long>, hit_starts array<int>, hit_ends array<int>"

    def searcher(phrases):
        @F.pandas_udf(fields)
        def search(texts: pd.Series, so_far: pd.DataFrame) -> pd.DataFrame:
            known, rows = phrases.value, []
            before = [so_far[n].to_numpy() for n in names]
            for first, words in _shards(texts, known.symbols):
                phrase, document, word = known.search(words)
                order = np.argsort(document, kind="stable")
                phrase, document, word = phrase[order], document[order], word[order]
                cuts = np.searchsorted(document, np.arange(len(words) + 1))
                for k, own in enumerate(words):
                    hit = slice(cuts[k], cuts[k + 1])
                    ids, starts, ends = (column[first + k] for column in before)
                    if cuts[k] < cuts[k + 1]:
                        found = np.unique(phrase[hit])
                        ids = sorted({*ids, *(int(i) for p in found for i in
                                              known.owners[known.owner_start[p]:known.owner_start[p + 1]])})
                        starts, ends = _merged(np.append(starts, word[hit]).astype(np.int64),
                                               np.append(ends, word[hit] + known.lengths[phrase[hit]]).astype(np.int64))
                    rows.append((len(own), int(sum(ends) - sum(starts)), ids, starts, ends))
            return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "hit_starts", "hit_ends"])
        return search

    names = ["item_ids", "hit_starts", "hit_ends"]
    found = docs.withColumn("__found", F.struct(*[
        F.array().cast(kind).alias(n) for n, kind in zip(names, ("array<long>", "array<int>", "array<int>"))]))
    for number in range(passes):
        part = usable.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        phrases = Shared(
            spark, Phrases.of(((r["id"], r["text"]) for r in part.toLocalIterator()), window))
        found = found.withColumn("__found", searcher(phrases)(F.col(text), F.struct(*[
            F.col(f"__found.{n}") for n in names])))
    return found.withColumns({n: F.col(f"__found.{n}") for n in ("n_words", "n_hit", *names)}).drop("__found")


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least one word in twenty stands inside a benchmark phrase."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit).cast("long") >= F.col(n_words))
