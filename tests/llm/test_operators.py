"""Small checks of the corpus operators on rows made up here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kipimo.llm import boilerplate, language, personal_data, quality, warc


def test_quality_counts(spark):
    text = "a b c d e x a b c d e\nsame line\nsame line #1\nsame line"
    docs = spark.createDataFrame([(1, text, "en", "old"), (2, None, None, None), (3, " \n", "en", "")], "doc_id int, text string, lang string, Kept string")
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert (rows[1].n_words, rows[1].n_symbols, rows[1].n_dup_lines, rows[1].n_repeat_words) == (18, 1, 1, 10)
    assert [rows[i].n_words for i in (2, 3)] == [0, 0] and not any(r.kept for r in rows.values())
    assert quality.judge(docs.limit(0)).where("kept").count() == 0


def test_boilerplate_goes_only_on_its_site(spark):
    rows = [(i, f"menu \nown {i}", "a") for i in range(20)] + [(90, "menu\nother", "b"), (91, None, None), (92, "", "a")]
    found = {r.doc_id: r for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert found[3].text == "own 3" and found[3].dropped_lines == 1
    assert (found[90].text, found[91].text, found[92].text) == ("menu\nother", None, "")


def test_boilerplate_of_a_large_site(spark):
    cookies = "This site uses cookies to work as it should."
    rows = [(i, f"own {i}" + "\nmenu" * (i % 100 == 0) + f"\n{cookies}" * (i % 400 == 0) + "\nrare" * (i % 400 == 1), "a") for i in range(4000)]
    rows += [(i, "a page\nthat was copied", "a") for i in range(4000, 4100)]
    found = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert (found[100], found[400]) == ("own 100", "own 400")
    assert (found[401], found[4000]) == ("own 401\nrare", "a page\nthat was copied")


def test_archive_round_trip(spark):
    rows = [(1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/", "WARC/1.1\r\n\r\né")]
    found = warc.round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_id = {r.page_id: r for r in found}
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    assert (by_id[1].record_type, by_id[1].refers_to, by_id[1].payload_bytes) == ("revisit", 2, 4)
    assert (by_id[3].payload_bytes, by_id[4].payload_bytes, by_id[4].record_type) == (0, 14, "response")


@pytest.mark.parametrize("runs", [[], [[]], [[1, 4], [2], [], [0, 4, 9]]])
def test_loser_tree_merges_in_order(runs):
    assert list(warc.merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


def test_language_of_short_and_missing_texts(spark):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    docs = spark.createDataFrame([*known, (20, "the dog", None), (21, None, "en"), (22, "123", "de")], "doc_id int, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs, F.lit(True))).collect()}
    assert (found[20], found[21], found[22]) == ("en", "und", "und")


def test_personal_data_spans(spark):
    # Addresses and numbers made up for this test.
    text = "é a.b@mail.example.com%x@y.org 1.2.3.4 1.2.3.256 +1 (555) 010-9999 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string")
    found = {r.id: [(s.kind, text[s.start:s.end]) for s in r.base_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1][:3] == [("email", "a.b@mail.example.com"), ("email", "%x@y.org"), ("ip", "1.2.3.4")]
    assert found[2] == found[3] == []


def test_secrets_with_digits_only_at_the_end(spark):
    # Credentials made up for this test.
    texts = ["password: Winterreise2024", 'token = "abcdefghijk1234"']
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: [(s.kind, texts[r.id][s.start:s.end]) for s in r.added_spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: [("secret", "Winterreise2024")], 1: [("secret", "abcdefghijk1234")]}
