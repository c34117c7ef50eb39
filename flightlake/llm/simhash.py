"""Near-duplicates by SimHash: fingerprints that differ in few bits, found by a trie self-join.

Two fingerprints within three bits agree on at least one of four quarters. Each distinct
fingerprint is therefore put in four tries, one per quarter, in which that quarter comes
first and has to match. Inside a trie, pairs of nodes are walked down together: a pair
splits into its children's pairs, adds a bit where they differ, and is dropped once it has
more differing bits than allowed. When the bits left fit the allowance, everything below
both nodes is linked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.components import smallest_reachable
from flightlake.llm.store import written

BITS = 64
SEED = 42
# A trie of more fingerprints is cut at its next bits, and pairs of its parts go to separate tasks.
TRIE_ROWS = 50_000
_CUT_BITS = 8
# Node pairs walked down together, which bounds memory.
_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the runs of ``shingle`` words, repeats included; 0 without words.

    A-Z count as a-z, and words stand between ASCII white space. Fewer words make one run.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    votes, count = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for start in range(0, count, _PAIRS):
        runs = zip(*(words[start + k:min(start + _PAIRS, count) + k] for k in range(shingle)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def _linked(prints: np.ndarray, nodes: np.ndarray, depth: int, allowed: int) -> np.ndarray:
    """Index pairs that join all ``prints`` within ``allowed`` bits of each other.

    ``prints`` are sorted within tries; ``nodes`` are pairs of trie nodes at ``depth`` with
    their differing bits: rows (start, end, start, end, bits). The pairs returned may leave
    out links that follow from others.
    """
    found, stack = [np.zeros((0, 2), np.int64)], [(depth, nodes)]
    while stack:
        if sum(map(len, found)) > 4 * _PAIRS:  # links that follow from others go
            root = _forest(len(prints), np.concatenate(found))
            found = [np.column_stack([np.arange(len(prints)), root])[root != np.arange(len(prints))]]
        depth, nodes = stack.pop()
        if len(nodes) > _PAIRS:
            stack += [(depth, nodes[:_PAIRS]), (depth, nodes[_PAIRS:])]
            continue
        a, a_end, b, b_end, bits = nodes.T
        # Pairs of single fingerprints are decided at once.
        single = (a_end - a == 1) & (b_end - b == 1)
        pair = nodes[single & (a != b)]
        if len(pair):
            near = np.bitwise_count(prints[pair[:, 0]] ^ prints[pair[:, 2]]) <= allowed
            found.append(pair[near][:, [0, 2]])
        nodes = nodes[~single]
        if not len(nodes):
            continue
        # All left bits may differ: link everything under both nodes to the first of them.
        whole = nodes[:, 4] + (BITS - depth) <= allowed
        for start, end, other, other_end, _ in nodes[whole]:
            below = np.concatenate([np.arange(start, end), np.arange(other, other_end)])
            found.append(np.column_stack([np.full(len(below), start), below]))
        nodes = nodes[~whole]
        if not len(nodes):
            continue
        a, a_end, b, b_end, bits = nodes.T
        a_cut, b_cut = (_first_one(prints, s, e, depth) for s, e in ((a, a_end), (b, b_end)))
        same = a == b
        children = [np.column_stack(c) for c in (
            (a, a_cut, b, b_cut, bits), (a_cut, a_end, b_cut, b_end, bits),
            (a, a_cut, b_cut, b_end, bits + 1))]
        # A node joined with itself has its two mixed pairs only once.
        children.append(np.column_stack((a_cut, a_end, b, b_cut, bits + 1))[~same])
        nodes = np.concatenate(children)
        stack.append((depth + 1, nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3])
                                       & (nodes[:, 4] <= allowed)]))
    return np.concatenate(found)


def _first_one(prints: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Where the bit at ``depth`` turns from 0 to 1 inside each node, by binary search."""
    start, end = start.copy(), end.copy()
    shift = np.uint64(BITS - 1 - depth)
    while True:
        open_ = start < end
        if not open_.any():
            return start
        middle = (start + end) // 2
        one = (prints[np.minimum(middle, len(prints) - 1)] >> shift) & np.uint64(1) == 1
        end = np.where(open_ & one, middle, end)
        start = np.where(open_ & ~one, middle + 1, start)


def _forest(size: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest index linked to each index."""
    root = np.arange(size)
    while True:
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        low = np.minimum(a, b)
        following = root.copy()
        np.minimum.at(following, a, low)
        np.minimum.at(following, b, low)
        while (following != following[following]).any():
            following = following[following]
        if (following == root).all():
            return root
        root = following


def _whole_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by trie, in tables of whole tries that end once they hold ``TRIE_ROWS`` rows."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < TRIE_ROWS or held[0]["trie"][0] == batch["trie"][-1]:
            continue
        # The last trie may go on in the next batch.
        table = pa.Table.from_batches(held)
        trie = table["trie"].to_numpy()
        whole = int(np.searchsorted(trie, trie[-1]))
        yield table.slice(0, whole)
        held, rows = table.slice(whole).to_batches(), table.num_rows - whole
    if held:
        yield pa.Table.from_batches(held)


def _join_tries(allowed: int, quarter: int):
    """For rows sorted by trie: links that connect each fingerprint to its near ones."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tries(batches):
            turned = table["turned"].to_numpy().view(np.uint64)
            trie, turn = table["trie"].to_numpy(), table["turn"].to_numpy()
            order = np.lexsort((turned, trie))
            turned, trie, turn = turned[order], trie[order], turn[order]
            starts = np.flatnonzero(np.append(True, trie[1:] != trie[:-1]))
            ends = np.append(starts[1:], len(trie))
            big = ends - starts > 1
            nodes = np.column_stack([starts, ends, starts, ends, np.zeros_like(starts)])[big]
            root = _forest(len(turned), _linked(turned, nodes, quarter, allowed))
            linked = np.flatnonzero(root != np.arange(len(root)))
            # Turn the bits back to get the fingerprints.
            turn = turn.astype(np.uint64)
            back = (turned >> turn) | (turned << ((np.uint64(BITS) - turn) % np.uint64(BITS)))
            prints = np.where(turn == 0, turned, back)
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                              pa.array(prints[root[linked]].view(np.int64))], ["a", "b"])
    return join


def near_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """(a, b) links among distinct fingerprints (a long column ``print``) of at most ``bits`` bits.

    The links connect exactly what all such pairs would connect, and are at most one per
    fingerprint and trie.
    """
    turns = bits + 1
    quarter = BITS // turns
    p = F.col("print")
    # One copy for each part of the bits, turned so that the part comes first.
    turned = prints.select(F.explode(F.array(*[
        F.struct(F.lit(t * quarter).alias("turn"),
                 (p if t == 0 else F.shiftleft(p, t * quarter).bitwiseOR(
                     F.shiftrightunsigned(p, BITS - t * quarter))).alias("turned"))
        for t in range(turns)])).alias("x")).select("x.*")
    head = F.shiftrightunsigned("turned", BITS - quarter)
    keyed = turned.withColumn("head", head)
    large = keyed.groupBy("turn", "head").count().where(F.col("count") > TRIE_ROWS).select("turn", "head", F.lit(True).alias("large"))
    # Large tries: a pair of parts per task, for parts that differ in no more bits than allowed.
    part = F.shiftrightunsigned("turned", BITS - quarter - _CUT_BITS).bitwiseAND(F.lit((1 << _CUT_BITS) - 1))
    masks = F.array(*[F.lit(m) for m in range(1 << _CUT_BITS) if m.bit_count() <= bits])
    other = part.bitwiseXOR(F.col("mask"))
    parted = (keyed.join(large, ["turn", "head"], "left")
              .withColumn("mask", F.explode(F.when(F.col("large"), masks).otherwise(F.array(F.lit(0)))))
              .withColumn("pair", F.when(F.col("large"), F.least(part, other) * 256 + F.greatest(part, other))
                          .otherwise(F.lit(-1))))
    tries = parted.select("turned", "turn", F.xxhash64("turn", "head", "pair").alias("trie"))
    return (tries.repartition("trie").sortWithinPartitions("trie")
            .mapInArrow(_join_tries(bits, quarter), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of each row of ``docs``.

    ``fingerprint`` has 16 hex digits. Rows whose fingerprints differ in at most ``bits`` bits
    are linked; ``component_id`` is the smallest key reachable over links, the row's own
    included (null only if no reachable row has a key). Null texts and texts without words
    have fingerprint zero and are linked like any other. Repeated rows stay repeated.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    rows = written(docs.select(F.col(key), of(F.col(text)).alias("print")), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min(key).alias("least"))
    # Order nodes by print only; the smallest key of each component follows from its members.
    roots = written(smallest_reachable(near_links(distinct.select("print"), bits)), "roots")
    grouped = (distinct.join(roots, F.col("print") == F.col("node"), "left")
               .select("print", "least", F.coalesce("root", "print").alias("root")))
    members = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(members, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
