import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightlake.llm import mixing, sharding, token_files, url_rules
from flightlake.session import scratch_dir


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("x"))
    before = sharding.place(rows, sharding.shard_tree(40))
    for shards in (41, 42):
        after = sharding.place(before, sharding.shard_tree(shards), into="grown")
        moved = after.where("shard != grown")
        assert 0 < moved.count() < 20_000 / shards * 1.3
        assert {r[0] for r in moved.select("grown").distinct().collect()} == {shards - 1}
        before = after.drop("shard").withColumnRenamed("grown", "shard")
    sizes = [r["count"] for r in before.groupBy("shard").count().collect()]
    assert len(sizes) == 42 and max(sizes) < 1.3 * 20_000 / 42


def test_changed_weights_move_rows_only_to_or_from_their_region(spark):
    rows = spark.range(5_000).withColumnRenamed("id", "doc_id")
    light = [[[(0, 1.0), (1, 1.0)]], [[(2, 1.0)], [(3, 1.0)]], [[(4, 1.0)]]]
    heavy = [[[(0, 1.0), (1, 1.0)]], [[(2, 4.0)], [(3, 1.0)]], [[(4, 1.0)]]]
    both = sharding.place(sharding.place(rows, light), heavy, into="later")
    moves = {(r.shard, r.later) for r in both.where("shard != later").select("shard", "later").distinct().collect()}
    assert {(0, 2), (3, 2), (4, 3)} <= moves and all(later in (2, 3) for _, later in moves) and (2, 3) not in moves
    with pytest.raises(ValueError):
        sharding.place(rows, [[[(0, 0.0)]]])


def test_slots_are_gapless_with_repeated_keys(spark):
    rows = spark.createDataFrame([(i % 300,) for i in range(1000)] + [(None,)] * 20, "doc_id long")
    got = sharding.number_slots(sharding.place(rows, sharding.shard_tree(7))).collect()
    assert len(got) == 1020
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.number_slots(sharding.place(rows.limit(0), sharding.shard_tree(7))).count() == 0


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
         ("block", "a.org/fr/se"), ("allow", "a.org/fr/secret/")]


@pytest.mark.parametrize("url", [
    "http://Example.NET/en/x", "http://example.net/en", "http://xexample.net/en/", "https://net", "https://net/",
    "http://b.a.org/fr/secre?x", "http://a.org/fr/secret/1", "http://a.org/fr/", "nothing", "", None, "a://", "http://..net/x",
    "http://example.com#/de/", "http://example.com/de//x", "http://net:80/"])
def test_longest_rule_wins(url):
    host, path = url_rules.host_and_path(url)
    fits = [r for r in RULES for h, _, p in [r[1].partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    want = max(fits, key=lambda r: len(r[1]), default=None)
    assert url_rules.RuleTrie(RULES).find(host, path) == (want and (want[1], want[0]))


def test_url_verdicts_keep_all_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "old"), (1, "http://a.net/x", "old"), (2, None, None)],
                                  "page_id long, url string, host string")
    got = sorted(url_rules.judge_urls(pages, RULES).collect())
    assert [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in got] == [
        (1, "a.net", "/x", "net/", "block")] * 2 + [(2, "", "", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), []).count() == 0


def _targets(sizes, weights=(1, 2, 3), most=3):
    """Shares excess out again and again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = dict.fromkeys(names, 0.0), set(names)
    left = float(sum(sizes.values()))
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 2000, None: 50, "é": 7, "Z": 900}, {"a": 5}, {"a": 0, "b": 9}, {None: 0}])
def test_targets_follow_the_repeated_sharing(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(_targets(sizes))


def test_documents_are_taken_as_often_as_expected(docs):
    table = docs([(i, "w " * (20 if i % 2 else 600), None, "a" if i < 400 else "b") for i in range(440)]).cache()
    taken, seeds = Counter(), 12
    for seed in range(seeds):
        for r in mixing.mix(table, weights=(1, 1), seed=seed).collect():
            taken[r.source, r.size] += r.copies
    for source, documents, share in (("a", 200, None), ("b", 20, None)):
        # Half of all words for each source, but no document more than three times.
        words = documents * 620
        share = min(3.0, 0.5 * 440 / 2 * 620 / words) if source == "b" else (220 * 620 - min(3 * 20 * 620, 0.5 * 220 * 620)) / words
        favour = {size: size / (size + mixing.MIDDLE_SIZE) for size in (20, 600)}
        mean = sum(size * f for size, f in favour.items()) / 620
        for size, f in favour.items():
            expected = share + min(share, 3 - share) * (f - mean)
            assert taken[source, size] / documents / seeds == pytest.approx(expected, abs=0.06)
    assert taken["a", 600] > 1.2 * taken["a", 20]


def test_mix_meets_targets_with_few_copies(spark, docs):
    made = [(i, "w " * (1 + i * 7919 % 300), None, ["hot", "hot", "b", "c", None, ""][i % 6]) for i in range(6000)]
    made += [(9001, None, None, "b"), (9002, " ", None, "b")]
    table = docs(made).withColumn("size", F.lit("clash"))
    mixed = mixing.mix(table)
    got = mixed.collect()
    assert len(got) == len(made) and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 150
    assert sorted(got, key=lambda r: r.doc_id) == sorted(mixing.mix(table).collect(), key=lambda r: r.doc_id)
    out = mixing.repeated(table, mixed)
    assert out.columns == table.columns
    assert Counter(r.doc_id for r in out.collect()) == {r.doc_id: r.copies for r in got if r.copies}
    assert mixing.mix(docs([])).count() == 0


def test_token_files_hold_every_text(spark, docs, small):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a   b\n\n\nc", "trail  ", "tab\t x \n y", "nul\0 z", "it's <|endoftext|>, o.k..", "é ü\xa0 ñ.x", "I'll Don'T 'tis é'll 'é a'sb",
           "10,5 €20 «¿qué?» – “so” it’s…", "ĳ ſ ǆ Ω 你好 ½ ²³ ª º µ", "\t\tx\r\ny \u2028z", "a\x01b \x7f \xad", "😀 ok",  "", None, "x" * 9000]
    rows = small + [(10_000 + i, t) for i, t in enumerate(odd)] + [(10_000, "again"), (None, "no key")]
    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(docs(rows).repartition(5), path, file)
    tokenizer = Tokenizer.from_file(file)
    assert 50256 in tokenizer.encode("it's <|endoftext|>, o.k..", add_special_tokens=False).ids
    want = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for k, t in rows)
    got = token_files.token_starts(spark, path, "doc_id", "ids").orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda k: (k is not None, k))
    place = 0
    for r in got:
        assert r.start == place and r.n_tokens == len(r.ids)
        place += r.n_tokens
    part = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    group = pq.ParquetFile(part).metadata.row_group(0).to_dict()["columns"]
    encodings = {c["path_in_schema"].split(".")[0]: json.dumps(c["encodings"]) for c in group}
    assert "DICTIONARY" in encodings["ids"] and "DELTA" in encodings["doc_id"]
    empty = scratch_dir(spark, "tokens")
    token_files.write_tokens(docs([]), empty, file)
    assert token_files.token_starts(spark, empty).count() == 0
