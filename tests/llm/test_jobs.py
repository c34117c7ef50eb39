"""The result columns of each job, on small tables with values worked out here."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightlake.llm import jobs
from flightlake.session import scratch_dir

PHRASE = "one two three four five six seven eight nine ten eleven twelve thirteen"
TEXTS = {1: "The dog and the cat went home, ÄÖ.", 2: None, 3: "", 4: "The dog and the cat went home, ÄÖ.", 5: f"Say: {PHRASE.upper()}!",
         # A password made up for this test.
         6: "x " * 5000 + 'Password = "abcdefgh12345"', 7: f"{PHRASE} " + "word " * 300, 8: "12 34"}
BENCHMARK = [(10, PHRASE), (9, PHRASE + " fourteen"), (11, "never there"), (12, None)]


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_dir(spark, "job-tables")

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))

    learned = [(100 + i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 3, "en" if i % 2 else "de", "web") for i in range(80)]
    save("documents", [(i, t, None, "a" if i % 2 else None) for i, t in TEXTS.items()] + learned,
         "doc_id long, text string, lang string, source string")
    save("benchmark", BENCHMARK, "item_id long, text string")
    save("pages", [(1, "https://Example.net/en/a?b", "<p>Only &auml; short note.</p>"), (2, None, None), (3, "http://a.net#x", "")],
         "page_id long, url string, html string")
    return path


def _by_id(result):
    rows = result.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) == len(TEXTS) + 80
    return found


def test_shard_columns(spark, folder):
    got = _by_id(jobs.shard_documents(spark, folder))
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law) == (len(data) + 16, zlib.crc32(data), "key")
    assert all(0 <= r.shard < 40 and r.grown_shard in (r.shard, 40) for r in got.values())
    assert sorted((r.shard, r.slot) for r in got.values()) == [
        (s, k) for s in range(40) for k in range(sum(r.shard == s for r in got.values()))]


def test_token_columns(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, start = _by_id(jobs.write_document_tokens(spark, folder)), 0
    for i in sorted(got):
        if i in TEXTS:
            ids = tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids + [2]
            assert (got[i].n_tokens, got[i].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert got[i].start == start
        start += got[i].n_tokens


def test_passage_columns(spark, folder):
    got = _by_id(jobs.find_benchmark_passages(spark, folder))
    both, none = (hashlib.sha256(x).hexdigest() for x in (b"10,9", b""))
    want = {1: (8, 0, 0, none, False), 2: (0, 0, 0, none, False), 5: (14, 13, 2, both, True), 7: (313, 13, 2, both, False)}
    assert {i: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in got.items() if i in want} == want


def test_language_columns(spark, folder):
    got = _by_id(jobs.identify_languages(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {2, 3, 8}
    assert all(got[100 + i].lang_pred == ("en" if i % 2 else "de") for i in range(80))


def test_group_columns(spark, folder):
    got = _by_id(jobs.near_duplicate_documents(spark, folder))
    assert [got[i].component_id for i in (1, 4, 2, 3, 101, 103)] == [1, 1, 2, 2, 101, 101]
    assert got[2].fingerprint == "0" * 16 and got[1].fingerprint == got[4].fingerprint and len(got[1].fingerprint) == 16


def test_secret_columns(spark, folder):
    got = _by_id(jobs.find_document_secrets(spark, folder))
    assert (got[6].n_assign, got[6].n_access, got[6].n_hex) == (1, 0, 0) and (got[2].n_assign, got[2].spans) == (0, "")
    # The whole match, from the word to the end of its value.
    span = f"assign:10000:{len(TEXTS[6]) - 1}"
    assert got[6].base_sha256 == hashlib.sha256(span.encode()).hexdigest() and span in got[6].spans.split(",")


def test_mix_columns(spark, folder):
    got = _by_id(jobs.mix_sources(spark, folder))
    words = {i: len((t or "").split()) for i, t in TEXTS.items()}
    assert {i: got[i].size for i in words} == words
    assert got[1].source_size == sum(n for i, n in words.items() if i % 2)
    assert sum({r.source: r.target for r in got.values()}.values()) == pytest.approx(sum(r.size for r in got.values()))
    assert all(0 <= r.taken <= 3 * r.size for r in got.values())


def test_page_columns(spark, folder):
    texts = {r.page_id: (r.text, r.n_chars) for r in jobs.extract_page_texts(spark, folder).collect()}
    assert texts == {1: ("Only ä short note.", 18), 2: ("", 0), 3: ("", 0)}
    urls = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.judge_page_urls(spark, folder).collect()}
    assert urls == {1: ("example.net", "/en/a", "example.net/en/", "allow"), 2: ("", "", None, "allow"), 3: ("a.net", "", None, "allow")}


def test_pipeline_stages_take_odd_rows(spark, folder, docs):
    known = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 3, "en" if i % 2 else "de", None) for i in range(80)]
    odd = [(None, "the dog and the cat"), (200, None), (201, ""), (202, "1 2"), (203, PHRASE), (203, PHRASE)]
    table = docs(known + odd).withColumn("score", F.lit("own")).withColumn("shard", F.lit("own"))
    kept = corpus_pipeline.keep_known_languages(spark, table, folder)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == table.columns and None in ids and not {200, 201, 202} & set(ids)
    clean = corpus_pipeline.drop_contaminated(spark, table, folder)
    assert clean.columns == table.columns and clean.count() == 84 and clean.where("doc_id = 203").count() == 0
    placed = corpus_pipeline.assign_shards(spark, table, folder)
    assert placed.count() == 86 and placed.where("shard between 0 and 39").count() == 86
    assert placed.where("doc_id = 203").select("shard").distinct().count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), folder).count() == 0
