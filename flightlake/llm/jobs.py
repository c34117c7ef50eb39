"""One function per operator over a folder of tables, with production settings.

Each takes a session and the folder that holds ``documents``, ``pages``, ``embeddings``, ``labels``
and ``benchmark`` as Parquet tables, works on every row of its table, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (contamination, filter_audit, language_id, main_text, mixing, multi_index,
                            repeated_spans, resampling, secrets, sharding, simhash, token_files, url_rules)
from flightlake.session import scratch_dir
from flightlake.tables import read_table

SHARDS = 40
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
# Sources in order take these weights in turn.
SOURCE_WEIGHTS = (1, 2, 3)
SHINGLE_WORDS, FINGERPRINT_BITS = 3, 3


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot, and the shard it would have with one shard more."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.place(docs, sharding.shard_tree(SHARDS))
    slotted = sharding.number_slots(placed)
    return sharding.place(slotted, sharding.shard_tree(SHARDS + 1), into="grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return multi_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, top=20)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages that stand in an earlier document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(docs)


def write_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Token files of all documents, written and read back: place, length and checksum of each.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = output or scratch_dir(spark, "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, file)
    rows = token_files.token_starts(spark, path, "doc_id", token_files.ids_crc32("ids").alias("ids_crc32"))
    return rows.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"), "hit_starts", "hit_ends")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_language_model(docs, ~held_out)
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order they may run."""
    docs = read_table(spark, tables_dir, "documents")
    failures = filter_audit.text_failures(F.col("text"))
    counts = filter_audit.count_failures(docs, read_table(spark, tables_dir, "labels"), failures)
    return filter_audit.audit_orders(counts, "ABCDE")


def resample_to_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 % of the documents that a weighted draw towards the benchmark's texts takes."""
    ranked = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random-looking strings in each document, by place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secrets.train_ratios(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, ratios)
    counts = [secrets.count_kind("known", name).alias(f"n_{name}") for name in secrets.KNOWN_FORMS]
    return found.select("doc_id", *counts, F.sha2(secrets.written_spans("known"), 256).alias("base_sha256"),
                        secrets.written_spans("spans").alias("spans"))
