"""Token ids of a corpus as Parquet list columns, in key order, for selective reads.

Ids are dictionary-encoded, so one takes 16 bits for a vocabulary of 50,000; keys and counts,
which rise or stay small, are delta-encoded. Row groups and pages have set sizes and page
indexes, so a reader fetches a few documents or only the counts without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flightlake.llm.store import Shared

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

# Where byte-level BPE cuts a text before it merges anything: letters, digits or signs with a space
# before them, and single white spaces. This holds for the characters named here; texts with others,
# or with several white spaces that may make one word, are left to the tokenizer.
_LETTERS, _SIGNS = r"A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{17f}", (
    r"!-/:-@\[-`{-~\x{a1}-\x{a9}\x{ab}\x{ac}\x{ae}-\x{b1}\x{b4}\x{b6}-\x{b8}\x{bb}\x{bf}\x{d7}\x{f7}"
    r"\x{2010}-\x{2027}\x{2030}-\x{205e}\x{20ac}")
_WORD = rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|[\n\t ]"
_UNCUT = rf"[^\n\t 0-9{_LETTERS}{_SIGNS}]|[\n\t ]{{3}}|[\n\t ]{{2}}\z"
# The vocabulary writes each byte as a character: visible ones of Latin-1 stand for themselves,
# the others follow from 256 on in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_AS_WRITTEN = [chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256)]
# So many words are kept with their ids in each worker before the older ones go.
_KNOWN = 400_000
# Texts of so many bytes are encoded together, which bounds memory.
_AT_ONCE = 4 << 20


class Encoder:
    """Byte-level BPE that keeps the words it has met, as they repeat far more than texts.

    The string of a special token in a text becomes that token's id.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id

    def __getstate__(self):
        return {"definition": self.definition, "end_id": self.end_id}

    def _load(self):
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(self.definition)
        # Texts with such a token are encoded whole, as the cuts would split it.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.uncut = "|".join([_UNCUT, *(re.escape(token.content) for token in added)])
        # Ids as bytes of 32-bit integers, which take little memory.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isascii() and word.isprintable():
                written = word.replace(" ", _AS_WRITTEN[32])
            else:
                written = "".join([_AS_WRITTEN[b] for b in word.encode()])
            ids = array("i", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()
        self.words[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each whole text with the end id after them; null texts count as empty."""
        if not hasattr(self, "tokenizer"):
            self._load()
        upto = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
        cuts = [0, *(np.flatnonzero(np.diff(upto // _AT_ONCE)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self._encode(texts[a:b]) for a, b in zip(cuts, cuts[1:])])

    def _encode(self, texts: pa.Array) -> pa.Array:
        if len(self.words) > _KNOWN:
            self.words, self.older = {}, self.words
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.uncut)
        uncut = {i: self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                 for i in np.flatnonzero(np.asarray(whole)).tolist()}
        texts = pc.if_else(whole, "", texts)
        cut = pc.split_pattern(pc.replace_substring_regex(texts, _WORD, "\\0\0"), "\0")
        coded = cut.flatten().dictionary_encode()
        # The ids of the distinct words in a row, then the stretch of them for each word.
        found = [self.words.get(word) or self._word(word) for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        flat = np.frombuffer(b"".join(found), np.int32)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start = np.cumsum(size) - size
        which = np.asarray(coded.indices)
        sizes = size[which]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.arange(upto[-1]) + np.repeat(start[which] - upto[:-1], sizes)]
        edges = upto[np.asarray(cut.offsets) - cut.offsets[0].as_py()]
        rows = [np.append(uncut.get(i, ids[a:b]), self.end_id)
                for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate(rows or [[]]).astype(np.int32)))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                 key: str = "doc_id", text: str = "text") -> None:
    """Write (``key``, n_tokens, ids) for each row of ``docs`` to the new folder ``path``.

    Files, and rows in them, follow the order of ``key``, nulls first. Rows that repeat a key
    are kept, in any order among themselves. Null and empty texts give the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = Shared(docs.sparkSession, Encoder(file.read(), end_id))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return shared.value.encode(texts)

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    (ordered.select(key, encoded(F.col(text)).alias("ids"))
     .select(key, F.size("ids").alias("n_tokens"), "ids")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "true")
     .option(f"parquet.enable.dictionary#{key}", "false")
     .option("parquet.enable.dictionary#n_tokens", "false").option("compression", "zstd")
     .parquet(path))


def token_starts(spark: SparkSession, path: str, *columns: str | Column) -> DataFrame:
    """The files' rows with ``start``, the number of ids in all documents before, and ``columns``.

    Only the counts and the given columns are read. Running sums stay inside a file, which the sizes of the
    files before shift.
    """
    rows = spark.read.parquet(path).select("n_tokens", *columns,
                                           F.col("_metadata.file_name").alias("__file"),
                                           F.col("_metadata.row_index").alias("__row"))
    upto = (Window.orderBy("__name").rowsBetween(Window.unboundedPreceding, -1))
    files = (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("__name"))
             .agg(F.sum("n_tokens").alias("__n"))
             .select("__name", F.coalesce(F.sum("__n").over(upto), F.lit(0)).alias("__before")))
    inside = Window.partitionBy("__file").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("__upto", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, F.col("__file") == F.col("__name"))
            .withColumn("start", F.col("__before") + F.col("__upto"))
            .drop("__file", "__row", "__name", "__before", "__upto"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    flat = np.asarray(ids.values).astype("<u4", copy=False).view(np.uint8)
    ends = np.asarray(ids.offsets).tolist()
    return pa.array([zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
