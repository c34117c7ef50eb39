"""Drawing documents that resemble a target text collection, by hashed word n-grams.

Runs of one to three words fall into buckets. A bucket's gain is the log ratio of its share
in the target texts to its share in the corpus, and a document weighs the sum of the gains of
its n-grams. The sum is taken on bits: a document's bucket counts become planes of one bit
per bucket, as do the signed gains, and each pair of planes adds the number of their common
bits times a power of two. The weights are therefore exact integers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.store import Shared, written

BUCKETS = 10_000
LONGEST_RUN = 3
# Texts of so many bytes are cut into words together, and so many documents counted together.
_AT_ONCE = 2 << 20
_ROWS_AT_ONCE = 128
# Words are hashed one byte of all words at a time up to this length, the rest of each alone.
_LONG_WORD = 48

# Letters A-Z in lower case, other word bytes as they are, and 0 for what separates words.
_WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 0
                        for c in range(256)], np.uint8)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _extended(state: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC registers after further bytes: ``size`` of them from ``start`` in ``data`` for each."""
    state, rows = state.copy(), np.arange(len(state))
    for byte in range(min(int(size.max(initial=0)), _LONG_WORD)):
        rows = rows[size[rows] > byte]
        now = state[rows]
        state[rows] = _CRC[(now ^ data[start[rows] + byte]) & 255] ^ now >> 8
    for row in np.flatnonzero(size > _LONG_WORD).tolist():
        rest = data[start[row] + _LONG_WORD:start[row] + size[row]]
        state[row] = zlib.crc32(rest, int(state[row]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    return state


def hashed_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, words of each text, text of each run, bucket of each run) for some texts at a time.

    A run is one to ``LONGEST_RUN`` consecutive words joined by a space; its bucket is the
    CRC-32 of its UTF-8 bytes modulo ``BUCKETS``.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    upto = np.cumsum(np.asarray(pc.binary_length(texts)))
    cuts = [0, *(np.flatnonzero(np.diff(upto // _AT_ONCE)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        some = texts[a:b]
        edges = np.frombuffer(some.buffers()[1], np.int64, len(some) + 1, some.offset * 8)
        data = np.frombuffer(some.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
        # A separator before each text keeps words of different texts apart.
        owner = np.repeat(np.arange(len(some)), np.diff(edges) + 1)
        spaced = np.zeros(len(owner) + 1, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(len(some)), np.diff(edges)) + 1] = _WORD_BYTES[data]
        change = np.flatnonzero(np.diff(spaced != 0)) + 1
        start, size = change[::2], change[1::2] - change[::2]
        text = owner[start]
        state, found = _extended(np.full(len(start), 0xFFFFFFFF, np.uint32), spaced, start, size), []
        for words in range(LONGEST_RUN):
            if words:
                # The run that ended at the word before goes on with a space and this word.
                state = state[:-1]
                state = _extended(_CRC[(state ^ 32) & 255] ^ state >> 8, spaced, start[words:], size[words:])
            whole = text[words:] == text[:len(text) - words]
            found.append((text[words:][whole], (~state[whole] % BUCKETS).astype(np.int64)))
            if len(state) < 2:
                break
        yield a, np.bincount(text, minlength=len(some)), *(np.concatenate(c) for c in zip(*found))


def bucket_totals(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, bucket in hashed_runs(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares, rounded down."""
    corpus_sum, target_sum = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_sum / ((s + 1.0) * target_sum)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _plane(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class GainPlanes:
    """The gains in two's complement, one plane per bit; the highest plane counts as negative."""

    def __init__(self, gains: np.ndarray):
        bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = [_plane(gains >> bit & 1 == 1) for bit in range(bits)]
        self.values = [1 << bit for bit in range(bits - 1)] + [-1 << bits - 1]

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """The sum of count times gain for each row of bucket counts."""
        total = np.zeros(len(counts), np.int64)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            plane = _plane(counts & (1 << bit) != 0)
            for gain, value in zip(self.planes, self.values):
                total += np.bitwise_count(plane & gain).sum(1, dtype=np.int64) * (value << bit)
        return total

    def weigh(self, texts: pa.Array) -> pa.StructArray:
        """(n_words, n_features, weight) of each text."""
        words, features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
        for first, n_words, owner, bucket in hashed_runs(texts):
            words[first:first + len(n_words)] = n_words
            features[first:first + len(n_words)] = np.bincount(owner, minlength=len(n_words))
            order = np.argsort(owner, kind="stable")
            owner, bucket = owner[order], bucket[order]
            for a in range(0, len(n_words), _ROWS_AT_ONCE):
                rows = min(_ROWS_AT_ONCE, len(n_words) - a)
                some = slice(*np.searchsorted(owner, [a, a + rows]))
                counts = np.bincount((owner[some] - a) * BUCKETS + bucket[some], minlength=rows * BUCKETS)
                counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
                weight[first + a:first + a + rows] = self.weights(counts.reshape(rows, BUCKETS))
        return pa.StructArray.from_arrays([pa.array(c) for c in (words, features, weight)],
                                          ["n_words", "n_features", "weight"])


def in_order(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``position``, from 1 in the given order, sorted in as many tasks as needed."""
    parts = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("__at", F.monotonically_increasing_id()), "in-order")
    # The number holds the task in its upper bits and the row within it in the lower 33.
    task, row = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__n"))
              .select("__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    return (parts.join(starts, task == F.col("__task"))
            .withColumn("position", F.col("__start") + row + 1).drop("__at", "__task", "__start"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_words, n_features, weight, score and rank of every document.

    Of the documents with ``min_words`` words or more, the ``percent`` % with the highest
    scores are drawn and ranked from 1, ties going to the smaller key; the others' rank is
    null. A score is the weight plus Gumbel noise that only ``seed`` and key decide, so the
    draw takes documents in proportion to exp(weight / 1000), and reruns agree. Null texts have
    no words. Rows that repeat a key are scored each for itself; null keys share one draw of noise.
    """
    gains = bucket_gains(bucket_totals(docs, text), bucket_totals(target))
    shared = Shared(docs.sparkSession, GainPlanes(gains))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        return shared.value.weigh(texts)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))
    # Stored, as sorting in ranges reads its input twice.
    scored = written(docs.select(key, weigh(F.col(text)).alias("__w")).select(key, "__w.*")
                     .withColumn("score", F.col("weight") + noise)
                     .withColumn("__out", F.col("n_words") < min_words), "weights")
    ranked = in_order(scored, "__out", F.col("score").desc(), key)
    able = ranked.where(~F.col("__out")).count()
    return ranked.withColumn("rank", F.when(F.col("position") <= percent * able // 100, F.col("position"))).drop(
        "__out", "position")
