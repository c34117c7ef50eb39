"""Removing passages that repeat across documents, by hashing runs of sentences.

Every sentence is hashed together with the words after it, and with those before it, up to a set
number of words, so a span runs over several sentences and may end inside one. Spans are grouped
over the whole corpus. One that stands in several documents stays in that with the smallest key,
at its first place, and its sentence is removed elsewhere. A short sentence that texts share by
chance stays, as the words around it differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.store import written

# Words in a span. A repeated passage of twice as many always has one for each sentence within it.
SPAN_WORDS = 25
# Texts cut and hashed together, which bounds memory.
_TEXTS = 200

# Full stops that need no space after them, as in Chinese, and quotes and brackets that close a sentence.
_STOPS = "\u3002\uff01\uff1f\uff61\u0964\u0965\u061f\u06d4\u1362"
_CLOSING = "\"'\u201c\u201d\u2018\u2019\u00ab\u00bb\u2039\u203a)\\]}\u300d\u300f\uff09\u3011\u300b"
_END = re.compile(rf"(?:(?<![.!?\u2026])[.!?\u2026]++[{_CLOSING}]*+(?=\s)|[{_STOPS}]+[{_CLOSING}]*|\n)\s*")
# Scripts without spaces between words; each letter counts as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def sentences(text: str | None) -> list[str]:
    """The text cut after sentence ends and line breaks; joined, the pieces give it back."""
    text = text or ""
    cuts = [0, *(end.end() for end in _END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def spans(text: str | None) -> list[tuple[int, int, bool]]:
    """(hash, sentence, whether the text had this span at an earlier place), two for most sentences."""
    parts = [s.split() for s in sentences(text)]
    words = [word for part in parts for word in part]
    joined, first = " ".join(words), list(accumulate(map(len, parts), initial=0))
    place = list(accumulate((len(word) + 1 for word in words), initial=0))
    if joined.isascii() or not _UNSPACED.search(joined):
        upto = range(len(words) + 1)
    else:
        upto = list(accumulate((1 + len(_UNSPACED.findall(word)) for word in words), initial=0))
    found, known = [], {}
    for i, (start, end) in enumerate(zip(first, first[1:])):
        if start == end:
            continue
        after = max(bisect_left(upto, upto[start] + SPAN_WORDS), end)
        before = min(bisect_right(upto, upto[end] - SPAN_WORDS) - 1, start)
        for a, b in {(start, after), (before, end)}:
            if a >= 0 and b <= len(words):
                code = xxhash.xxh3_64_intdigest(joined[place[a]:place[b] - 1].encode("utf-8", "surrogatepass")) - (1 << 63)
                found.append((code, i, known.setdefault(code, a) < a))
    return found


def _all_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each text with its key, for some texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, _TEXTS):
            some = batch.slice(first, _TEXTS)
            each = [spans(text) for text in some.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(each)), [len(own) for own in each])
            table = np.array([span for own in each for span in own], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(rows)), pa.array(table[:, 0]),
                                              pa.array(table[:, 1].astype(np.int32)), pa.array(table[:, 2] == 1)],
                                             ["__key", "code", "sentence", "again"])


def _without(text: str | None, gone) -> tuple[str | None, int]:
    """The text without the numbered sentences, and their number."""
    gone = set(gone)
    return "".join(p for i, p in enumerate(sentences(text)) if i not in gone), len(gone)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``removed`` sentences counted.

    Documents without repeats keep their text as it is; one that is all repeats gets an empty
    text. Null texts stay null with 0 removed. Rows with the same key count as one document,
    and rows with a null key are left alone. ``removed`` replaces a column of that name.
    """
    keyed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    kind = keyed.schema["__key"].dataType.simpleString()
    # Stored, so that texts are cut and hashed once for both steps below.
    found = written(keyed.mapInArrow(_all_spans, f"__key {kind}, code long, sentence int, again boolean"), "spans")
    shared = (found.groupBy("code").agg(F.min("__key").alias("__first"), F.max("__key").alias("__last"))
              .where("__first < __last").select("code", "__first"))
    # Spans that a text repeats within itself need no other document.
    later = (found.join(shared, "code", "left")
             .where(F.col("again") | (F.col("__first") < F.col("__key")))
             .groupBy("__key").agg(F.collect_set("sentence").alias("__gone")))

    @F.pandas_udf("text string, removed int")
    def without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if g is None or t is None else _without(t, g) for t, g in zip(texts, gone)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    left = docs.join(later, F.col(key) == F.col("__key"), "left").drop("__key")
    cleaned = left.withColumn("__left", without(F.col(text), F.col("__gone")))
    return cleaned.withColumns({text: F.col("__left.text"), "removed": F.col("__left.removed")}).drop("__left", "__gone")
