import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm import boosted_trees, language_id, main_text, multi_index


def _exact(rows, query, top):
    vector = dict(rows)
    scores = sorted((-float(np.dot(vector[query], v)), i) for i, v in rows if i != query)
    return [i for _, i in scores[:top]]


def test_full_coverage_finds_the_exact_neighbours(spark):
    made = np.random.default_rng(4)
    rows = [(i, made.normal(size=6).round(2).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(1000, 1100)]  # a vector that many rows share
    odd = [(2000, None), (2020, [0.0] * 6), (2040, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2060, [float("nan")] * 6), (2080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = multi_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, top=8, codes=4, coverage=1.0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    assert found == {i: _exact(rows, i, 8) for i, _ in rows if i % 20 == 0}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = multi_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [
        (0, 1, 1, 1.0), (0, 2, 20, 1.0), (20, 1, 0, 1.0), (20, 2, 1, 1.0)]
    assert multi_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_recall_on_given_vectors(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in table.collect()]
    got = multi_index.nearest_neighbours(table, F.col("vec_id") % 100 == 0, least=0).collect()
    want = {(i, j) for i, _ in rows if i % 100 == 0 for j in _exact(rows, i, 20)}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    target = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    model = boosted_trees.BoostedTrees().fit(rows[:2000], target[:2000])
    assert ((model.predict(rows[2000:]) > 0) == target[2000:]).mean() > 0.95


@pytest.fixture(scope="module")
def extractor():
    return main_text.MainText()


def test_main_text_of_new_made_up_pages(extractor):
    made, right = random.Random(77), 0
    for _ in range(200):
        page = main_text._made_page(made)
        text = extractor.extract([page])[0]
        right += text.count(main_text._MARK) == page.count(main_text._MARK) and all(
            main_text._MARK in line for line in text.split("\n"))
    assert right >= 190


def test_main_text_blocks_and_odd_pages(spark, extractor):
    page = ("<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/x>More</a></li></ul></nav><article><h1>A &amp; B</h1>"
            "<p>First  <b>bold <i>deep</i></b>\n text, with <a href=/y>a link</a>.<br><p>Second &eacute; one, it is.</p>"
            "<script>no()</script></article><footer>&copy; Someone</footer></body></html>")
    want = "A & B\nFirst bold deep text, with a link.\nSecond é one, it is."
    assert extractor.extract([page]) == [want]
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<p", None), (5, "<div>" * 3000, None)],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == want and got[2] == got[3] == got[5] == ""
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("inner, lines", [
    ("<table><tr><th>Year</th><th>Sum</th></tr><tr><td>2020</td><td>17</td></tr></table>", ["Year", "Sum", "2020", "17"]),
    ("<ul><li><a href=/1>First link</a></li><li><a href=/2>Second link</a></li></ul>", ["First link", "Second link"]),
    ("<p>Press <label>Start</label> to go on.</p>", ["Press Start to go on."]),
    ("<figure><img src=x><figcaption>A view.</figcaption></figure>", ["A view."]),
    ("<form><label>Name</label><input><p>Fill this in.</p></form>", []),
    ("<div class=advert><p>Buy more of it now.</p></div>", [])])
def test_articles_stay_whole_without_what_surrounds_them(extractor, inner, lines):
    part = " ".join(f"Sentence {i} of the article goes on, and on." for i in range(30))
    page = (f"<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>Blog</a></li></ul></nav><article><h1>Title</h1>"
            f"<p>{part}</p>{inner}<p>{part}</p></article><div class=comments><p>Nice post, thanks.</p></div><footer>Imprint</footer></body></html>")
    assert extractor.extract([page]) == ["\n".join(["Title", part, *lines, part])]


def test_short_pages_keep_their_text(extractor):
    assert extractor.extract(["<p>Only a short note.</p>", "<html><body><div>Hello there.</div></body></html>"]) == [
        "Only a short note.", "Hello there."]


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    model = language_id.train_language_model(docs, ~held_out, rows=600)
    judged = language_id.identify(docs.where(held_out & F.col("lang").isNotNull()), model)
    shares = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert shares[0] > 0.97 and shares[1] < 0.05


def test_language_of_odd_texts(spark, docs):
    rows = [(i, "the cat and the dog " * 3, "en", None) for i in range(40)] + [
        (100 + i, "der hund und die katze " * 3, "de", None) for i in range(40)]
    model = language_id.train_language_model(docs(rows), F.lit(True))
    odd = docs([(1, None), (2, ""), (3, "12 -- 9"), (4, "the dog"), (4, "the dog"), (5, "die katze " * 300_000)])
    got = sorted((r.doc_id, r.lang_pred, 0 <= r.score <= 1) for r in
                 language_id.identify(odd.withColumn("score", F.lit("x")), model).collect())
    assert got == [(1, "und", True), (2, "und", True), (3, "und", True), (4, "en", True), (4, "en", True), (5, "de", True)]
    nothing = language_id.train_language_model(docs([]), F.lit(True))
    assert language_id.identify(odd, nothing).where("lang_pred != 'und'").count() == 0


def test_subwords_of_whole_texts_are_counted():
    once = "Der Hund läuft. " * 100
    for times in (1, 50):  # short texts and long ones are counted in different ways
        grams, counts = language_id.count_subwords(once * times)
        want = np.unique(language_id._subwords(once * times), return_counts=True)
        assert (grams == want[0]).all() and (counts == want[1]).all()
