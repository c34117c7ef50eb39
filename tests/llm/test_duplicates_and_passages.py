import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from flightlake.llm import components, contamination, repeated_spans, simhash


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One  two\tthree ONE two three one"
    words = "one two three one two three one".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("Two Words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def _components(prints, bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(prints))]


def _made_prints(seed, centres=30, each=25):
    made = random.Random(seed)
    found = {0, (1 << 64) - 1}
    for _ in range(centres):
        centre = made.getrandbits(64)
        for _ in range(each):
            found.add(centre ^ sum(1 << b for b in made.sample(range(64), made.randint(0, 4))))
    return sorted(found)


def _check_links(spark, prints, bits=3):
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = {r.node: r.root for r in components.smallest_reachable(simhash.near_links(table, bits)).collect()}
    groups = _components(prints, bits)
    got, want = {}, {}
    for p, g in zip(signed, groups):
        got.setdefault(roots.get(p, p), set()).add(p)
        want.setdefault(g, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_trie_join_links_what_all_pairs_link(spark):
    _check_links(spark, _made_prints(1))


def test_large_tries_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", 5)
    _check_links(spark, _made_prints(2, 12, 40))


def test_near_duplicates_of_odd_rows(spark, docs):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(9, long), (4, long), (7, long + " more"), (3, None), (8, ""), (5, "alone here now"), (5, "alone here now")]
    got = simhash.near_duplicates(docs(rows).withColumn("print", F.lit("x"))).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (4, 4), (5, 5), (5, 5), (7, 4), (8, 3), (9, 4)]
    assert {r.fingerprint for r in got if r.doc_id in (3, 8)} == {"0" * 16}
    assert simhash.near_duplicates(docs([])).count() == 0


def _hits(text, items, window=13):
    """Covered words and items found, by comparing every place."""
    words, covered, found = contamination.words_of(text), set(), set()
    for item, phrase in items:
        own = contamination.words_of(phrase)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    covered.update(range(at, at + size))
                    found.add(item)
    return len(words), len(covered), sorted(found)


def test_passages_are_found_like_by_brute_force(spark, docs, monkeypatch):
    made = random.Random(5)
    few = [made.choice("abc") for _ in range(400)]
    items = [(1, " ".join(few[:20])), (2, "a b"), (3, "C, c; C!"), (4, None), (5, "..."), (None, "a"),
             (6, "é1 zz"), (7, " ".join(few[100:113])), (2, "never there")]
    texts = [" ".join(few), " ".join(few[:200]), "é1 ZZ é1", None, "", "a", "x " * 50, "A-B", " ".join(few[90:140])]
    table = docs(list(enumerate(texts))).withColumn("n_hit", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [_hits(t, [i for i in items if i[0] and i[1]]) for t in texts]
    for size in (contamination.PASS_BYTES, 40):  # in one pass, then in several
        monkeypatch.setattr(contamination, "PASS_BYTES", size)
        got = contamination.find_items(table, benchmark).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, list(r.item_ids)) for r in got] == want
    spans = got[2]
    assert list(zip(spans.hit_starts, spans.hit_ends)) == [(0, 2)]
    assert contamination.find_items(table.limit(0), benchmark).count() == 0
    assert contamination.find_items(table, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_wavelet_tree_ranks_and_symbols():
    symbols = np.random.default_rng(0).integers(0, 11, 500)
    tree = contamination.WaveletTree(symbols, 4)
    at = np.arange(501)
    for s in range(11):
        assert (tree.rank(np.full(501, s), at) == [(symbols[:i] == s).sum() for i in at]).all()
    assert (tree.symbol(np.arange(500)) == symbols).all()


def test_sentences_give_the_text_back(small):
    for _, text in small[:50] + [(0, "a. b\n\n c!? d"), (0, " \n "), (0, "no end")]:
        assert "".join(repeated_spans.sentences(text)) == (text or "")


def test_repeated_passages_stay_in_one_document(docs):
    made = random.Random(3)

    def prose(n):
        return " ".join("".join(made.choice("abcdefgh") for _ in range(6)) + "." * (i % 9 == 8) for i in range(n))
    passage = prose(63)
    texts = [f"{prose(45)} {passage} {prose(45)}" for _ in range(4)]
    clean = prose(200)
    rows = [*enumerate(texts, 10), (20, clean), (21, None), (22, ""), (23, "Short. Same."), (24, "Short. Same."),
            (25, f"{passage} Something else. {passage}"), (None, passage)]
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(docs(rows).withColumn("removed", F.lit("x"))).collect()}
    assert got[10].text == texts[0] and got[10].removed == 0
    for i in (11, 12, 13):
        assert passage not in got[i].text and got[i].text == texts[i - 10].replace(passage + " ", "")
    assert got[25].text == "Something else. "
    assert got[20].text == clean and got[21].text is None and got[22].text == ""
    assert got[23].text == got[24].text == "Short. Same." and got[None].text == passage
    again = repeated_spans.remove_repeats(docs([(1, f"{passage} Between. {passage}")])).first()
    assert again.text.count(passage) == 1
    assert repeated_spans.remove_repeats(docs([])).count() == 0


def test_sentences_end_at_quotes_brackets_and_other_full_stops():
    assert repeated_spans.sentences('He said "go." Then (so it was.) he went.') == [
        'He said "go." ', "Then (so it was.) ", "he went."]
    assert repeated_spans.sentences("我们走吧。他说「好的。」然后走了!3.5 a.b") == ["我们走吧。", "他说「好的。」", "然后走了!3.5 a.b"]


def test_repeats_of_short_whole_sentences_inside_a_cut_passage_go(docs):
    made = random.Random(8)

    def words(n):
        return " ".join("".join(made.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    # The passage starts and ends inside sentences, with whole ones of 1, 14, 1 and 2 words between.
    whole = f"{words(1)}. {words(14)}. {words(1)}. {words(2)}. "
    passage = f"{words(18)}. {whole}{words(18)}"
    rows = [(i, f"{words(9)} {passage} {words(9)}.") for i in range(2)]
    chinese = "这是一个很长的句子用来测试。它在两个文件里都出现了。"
    rows += [(2, f"甲乙丙。{chinese}子丑寅。"), (3, f"丁戊己。{chinese}卯辰巳。")]
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(docs(rows)).collect()}
    assert got[0].text == rows[0][1] and got[1].text == rows[1][1].replace(whole, "") and got[1].removed == 4
    assert got[2].text == rows[2][1] and got[3].text == "丁戊己。卯辰巳。"


def test_short_sentences_that_texts_share_by_chance_stay(docs):
    made = random.Random(12)

    def words(n):
        return " ".join("".join(made.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    line = f"{words(12)}. {words(9)}.\n"
    rows = [(i, f"{words(20)}. {line}{words(20)}. {line}{words(30)}.") for i in range(6)]
    got = repeated_spans.remove_repeats(docs(rows)).collect()
    assert {(r.doc_id, r.text, r.removed) for r in got} == {(i, text, 0) for i, text in rows}


def test_spans_are_the_words_around_each_sentence():
    text = "a b. " + " ".join(f"w{i}" for i in range(40)) + ". c d.\n\n e " + "f " * 24 + "g. h"
    words, parts = text.split(), [s.split() for s in repeated_spans.sentences(text)]
    want, start = set(), 0
    for i, part in enumerate(parts):
        end = start + len(part)
        for a, b in ((start, max(end, start + 25)), (min(start, end - 25), end)):
            if part and a >= 0 and b <= len(words):
                want.add((xxhash.xxh3_64_intdigest(" ".join(words[a:b])) - (1 << 63), i, False))
        start = end
    assert set(repeated_spans.spans(text)) == want and len(want) > 4
    # A very long text and one without a space are cut as a whole.
    assert len(repeated_spans.spans("One two three. " * 100_000)) > 199_000 and repeated_spans.spans("x" * 10 ** 6) == []


def test_tries_stay_whole_between_batches(monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", 10)
    tries = np.sort(np.random.default_rng(3).integers(0, 12, 100).tolist() + [5] * 40)
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], ["trie"]) for part in np.split(tries, [0, 3, 30, 31, 60, 90])]
    tables = [t["trie"].to_pylist() for t in simhash._whole_tries(iter(batches))]
    assert sum(tables, []) == tries.tolist() and len(tables) > 3
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
