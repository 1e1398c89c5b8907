"""Learned operators on tables made up here, empty ones included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kipimo.llm import benchmark_leaks, classes, language, toxicity


def test_word_probabilities_of_empty_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in classes.score(docs, classes.train(docs)).collect()}
    assert [found[i].n_tokens for i in (1, 2, 3)] == [4, 1, 1] and found[1].train_tokens == 6
    nothing = classes.train(docs.limit(0))
    assert {r.n_known for r in classes.score(docs, nothing).collect()} == {0}


def test_words_that_are_not_frequent_have_classes_too(spark):
    chance = random.Random(1)
    nouns, verbs = ([f"{kind}{i}end" for i in range(700)] * 8 for kind in "nv")
    chance.shuffle(nouns)
    chance.shuffle(verbs)
    pairs = [f"{n} {v}" for n, v in zip(nouns, verbs)]
    docs = spark.createDataFrame([(i, " ".join(pairs[i:i + 8])) for i in range(0, len(pairs), 8)], "doc_id long, text string")
    model = classes.train(docs, classes=4)
    tried = spark.createDataFrame([(i, f"n{i}end v{i}end n{i}end v{i}end") for i in range(700)]
                                  + [(1000 + i, f"n{i}end n{i}end v{i}end v{i}end") for i in range(700)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in classes.score(tried, model).collect()}
    assert sum(found[i] > found[1000 + i] + 1 for i in range(700)) > 690


def test_leaks_of_copied_items(spark):
    item = " ".join(f"word{i}" for i in range(30))
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before it {item} after it"), (2, "nothing of the kind"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [leak.item_id for leak in r.leaks] for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {1: [7], 2: [], 3: []}
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_different_texts_come_once(spark, monkeypatch):
    texts = spark.createDataFrame([("a b",), ("a b",), ("a  b",), (None,), (None,), ("",), ("c",)], "text string").repartition(3)
    for most in (benchmark_leaks.BROADCAST_TEXTS, 0):
        monkeypatch.setattr(benchmark_leaks, "BROADCAST_TEXTS", most)
        assert sorted(r[0] or "" for r in benchmark_leaks.different(texts).collect()) == ["", "", "a  b", "a b", "c"]


def test_leaks_of_a_passage_that_items_share_and_many_texts_hold(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    items = spark.createDataFrame([(i, passage) for i in range(4)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"text {i} " + (passage if i % 3 == 0 else "of something else")) for i in range(60)], "doc_id long, text string")
    found = {r.doc_id: [leak.item_id for leak in r.leaks] for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {i: [0, 1, 2, 3] if i % 3 == 0 else [] for i in range(60)}


def test_automaton_finds_terms_and_misspellings():
    lexicon = toxicity.Lexicon([("pathetic", False), ("lowei", True)])

    def verdict(word):
        state = 2
        for letter in word:
            state = lexicon.step[state, lexicon.letters.get(letter, 0)]
        return lexicon.verdict[state]

    assert [verdict(w) for w in ("pathetic", "loweiung", "pathetc", "pathxtic", "patthetic", "pathos", "lowe")] == [2, 2, 1, 1, 1, 0, 0]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels, F.lit(True))).where("score between 0 and 1").count() == 2


def test_leaks_of_long_items(spark):
    """Long items copied word for word between other words, and with every tenth word replaced."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    some = lambda n: chance.choices(words, k=n)
    items = [some(chance.choice([45, 200, 400])) for _ in range(150)]
    reworded = [[chance.choice(words) if i % 10 == 3 else w for i, w in enumerate(item)] for item in items]
    texts = [some(70) + item + some(90) for item in items + reworded] + [some(500) for _ in range(50)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: [leak.item_id for leak in r.leaks] for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found == {i: [i % 150] if i < 300 else [] for i in range(350)}


def test_many_languages(spark):
    """Forty made-up languages in several scripts, each with its own words; some are rare."""
    chance = random.Random(4)
    letters = ["abcdefghijklmnoprstuvz", "абвгдежзиклмнопрстуф", "αβγδεζηθικλμνοπρστ", "אבגדהוזחטיכלמנס"]
    words = {f"l{k:02d}": ["".join(chance.choices(letters[k % 4], k=chance.randint(2, 7))) for _ in range(40)] for k in range(40)}
    text = lambda lang: " ".join(chance.choices(words[lang], k=30))
    known = [(text(lang), lang) for k, lang in enumerate(words) for _ in range(5 if k % 2 else 25)]
    model = language.train(spark.createDataFrame(known, "text string, lang string"), F.lit(True))
    tried = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(5)], "text string, lang string")
    assert language.identify(tried, model).where("lang_pred = lang").count() >= 0.95 * 200


def test_misspelt_terms(spark):
    """Toxic texts with one wrong letter in each term, and ordinary words that look like terms; all made up for the test."""
    chance = random.Random(6)
    common, terms = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], ["clown", "moron", "scum", "pathetic"]
    text = lambda *more: " ".join(chance.sample([*chance.choices(common, k=20), *more], 20 + len(more)))
    rows = [(i, text(*chance.sample(terms, 2)) if i % 4 == 0 else text(*chance.choices(["crown", "brown", "slum"], k=2)), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    assert {"crown", "slum"} <= set(model.lexicon.usual)
    wrong = {"clown": "clovn", "scum": "skum", "pathetic": "patetic"}
    tried = spark.createDataFrame([(i, text(*(wrong[t] for t in chance.sample(["clown", "scum", "pathetic"], 2)))) for i in range(40)]
                                  + [(100 + i, text("crown", "slum", "brown")) for i in range(40)] + [(200, None), (201, "")], "doc_id long, text string")
    found = {r.doc_id for r in toxicity.score(tried, model).where("predicted = 1").collect()}
    assert found == set(range(40))
