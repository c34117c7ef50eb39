from collections import Counter

import corpus_pipeline


def test_one_row_stays_of_each_near_duplicate_group(spark, docs):
    rows = [(None, "a text without an id"), (None, "another one that has no id either"),
            (None, "shared by a row with an id"), (4, "shared by a row with an id"),
            (5, "the same row three times")] + [(5, "the same row three times")] * 2
    rows += [(6, "one id for two unlike texts"), (6, "whose words have nothing in common"), (9, None), (8, "")]
    table = docs(rows)
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "")
    assert got.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [rows[0], rows[1], rows[3], rows[4], rows[7], rows[8], (8, "")])


def test_rows_with_one_id_are_mixed_by_their_own_copies(spark, docs):
    rows = [(7, f"{'w ' * (1 + i % 9)}{i}", None, "a") for i in range(60)]
    rows += [(None, f"{'w ' * (1 + i % 9)}{i}", None, "b") for i in range(60)]
    rows += [(i, f"{'w ' * (1 + i % 9)}{i}", None, "c") for i in range(100, 160)]
    table = docs(rows)
    got = corpus_pipeline.mix_to_weights(spark, table, "")
    assert got.columns == table.columns
    taken = got.collect()
    assert max(Counter(taken).values()) <= 3
    words = Counter()
    for r in taken:
        words[r.source] += len(r.text.split())
    total = sum(len(r[1].split()) for r in rows)
    for source, weight in (("a", 1), ("b", 2), ("c", 3)):
        assert abs(words[source] - total * weight / 6) <= 5
