"""How filters interact: what each removes, repeats or alone finds, in every order they may run.

A document's failures make a mask of one bit per filter. Every mask has a wide integer of
64-bit fields, one for each outcome of each step of each order, and a field is 1 where the
documents of that mask have the outcome. Masks are counted on the executors first; the sum of
count times integer over a part's masks then holds all its figures at once. No count reaches
2**63, so no field runs over into the next.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.store import written

FIELD_BYTES = 8
# What a step does with a document, in the order of the fields.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")

_SPACES = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four filters; null texts count as empty.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 2 % of the
    characters are capital letters A-Z; D: the text holds a sign of markup or code.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def count_failures(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], part: str = "source",
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """(part, mask, documents, good, toxic): how many documents fail exactly the filters of a mask.

    Bit k of the mask stands for the k-th of ``failures``. The highest bit is a filter of its
    own, which fails every document whose text stands under a smaller ``key`` too, anywhere in
    the table. Null keys come after all others, and of rows that repeat a key one counts as the
    first. ``good`` and ``toxic`` count the documents that a row of ``labels`` calls so. Null
    parts go under the empty string. Copies are counted per text before any of them meet in a
    task, however many there are.
    """
    mask = F.lit(0)
    for bit, failed in enumerate(failures.values()):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"))
    judged = docs.select(F.col(key).alias("__key"), F.coalesce(part, F.lit("")).alias("part"), mask.alias("__mask"),
                         place.alias("__place"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("__text"))
    named = labels.groupBy(F.col("doc_id").alias("__labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("__good"), F.max((F.col("toxic") == 1).cast("int")).alias("__toxic"))
    group = ["part", "__mask", "__good", "__toxic"]
    # Stored, as texts are read and judged at some cost and both steps below need the result.
    texts = written(judged.join(named, F.col("__key") == F.col("__labelled"), "left").na.fill(0, ["__good", "__toxic"])
                    .groupBy("__text", *group).agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__place")),
                    "filter-texts")
    first = texts.groupBy(F.col("__text").alias("__same")).agg(F.min("__place").alias("__first"))
    passing = F.when(F.col("__place") == F.col("__first"), 1).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("__mask").alias("mask"), passing.alias("n")),
                             F.struct((F.col("__mask") + (1 << len(failures))).alias("mask"),
                                      (F.col("__n") - passing).alias("n"))))
    return (texts.join(first, F.col("__text") == F.col("__same")).select("part", "__good", "__toxic", split)
            .groupBy("part", "mask")
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("__good")).alias("good"),
                 F.sum(F.col("n") * F.col("__toxic")).alias("toxic")))


@cache
def _wide(mask: int, filters: int) -> int:
    """The packed outcomes of one document with this mask: orders, then steps, then outcomes."""
    fields = bytearray()
    for order in permutations(range(filters)):
        gone = False
        for step in order:
            fails = bool(mask >> step & 1)
            outcome = (not gone and not fails, not gone and fails, gone and fails, mask == 1 << step)
            for happens in outcome:
                fields += int(happens).to_bytes(FIELD_BYTES, "little")
            gone = gone or fails
    return int.from_bytes(fields, "little")


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of masks.

    ``filters`` names each bit of the mask by a letter. ``kept`` documents pass this step and
    all before, ``removed`` ones fail here first, ``redundant`` ones fail here but are gone
    already, and ``unique_fails`` fail this filter alone. ``good_lost`` and ``toxic_lost``
    count removed documents with such labels, and ``shapley`` adds up what the filter removes
    over all orders. Parts without documents have no rows.
    """
    orders = list(permutations(range(len(filters))))
    shape = (len(orders), len(filters), len(OUTCOMES))
    where = np.argsort(orders, axis=1)

    def unpacked(masks: pd.Series, numbers: pd.Series) -> np.ndarray:
        total = sum(int(n) * _wide(int(m), len(filters)) for m, n in zip(masks, numbers))
        return np.frombuffer(total.to_bytes(FIELD_BYTES * int(np.prod(shape)), "little"), "<i8").reshape(shape)

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        every, good, toxic = (unpacked(group["mask"], group[c]) for c in ("documents", "good", "toxic"))
        removed = OUTCOMES.index("removed")
        # A filter's removals at its own step of each order.
        shapley = np.take_along_axis(every[:, :, removed], where, 1).sum(0)
        rows = pd.DataFrame({
            "part": group["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders))})
        for k, name in enumerate(OUTCOMES):
            rows[name] = every[:, :, k].ravel()
        rows["good_lost"], rows["toxic_lost"] = good[:, :, removed].ravel(), toxic[:, :, removed].ravel()
        rows["shapley"] = shapley[np.array(orders)].ravel()
        return rows

    numbers = ", ".join(f"{name} long" for name in (*OUTCOMES, "good_lost", "toxic_lost", "shapley"))
    # A group has one row per mask at most.
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {numbers}")


# Reference statement for DuckDB: every document walks through every order.
FILTER_AUDIT_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT '' AS o UNION ALL
  SELECT o || f FROM orders, letters WHERE length(o) < 5 AND NOT contains(o, f)),
words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
fails AS (
  SELECT part, doc_id, concat(
    CASE WHEN len(w) < 200 THEN 'A' END, CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' END,
    CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' END,
    CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
    CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY t) THEN 'E' END) AS bad FROM words),
steps AS (
  SELECT o, s, o[s] AS f, o[1:s - 1] AS before FROM orders, range(1, 6) r(s) WHERE length(o) = 5),
walked AS (
  SELECT part, o AS filter_order, s AS step, f, bad, contains(bad, f) AS here, quality, toxic,
    length(translate(bad, before, '')) < length(bad) AS gone
  FROM fails LEFT JOIN labels USING (doc_id), steps),
counted AS (
  SELECT part, filter_order, step, f, count(*) FILTER (NOT gone AND NOT here) AS kept,
    count(*) FILTER (here AND NOT gone) AS removed, count(*) FILTER (here AND gone) AS redundant,
    count(*) FILTER (bad = f) AS unique_fails, count(*) FILTER (here AND NOT gone AND quality = 1) AS good_lost,
    count(*) FILTER (here AND NOT gone AND toxic = 1) AS toxic_lost
  FROM walked GROUP BY ALL)
SELECT * EXCLUDE (f), CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley FROM counted
"""
