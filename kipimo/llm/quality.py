"""Quality rules: counts of words, symbols and repeats, and distance from the language's usual text.

Everything here is Spark column expressions. Two passes over the texts: the
first takes, per language, the median histogram of character classes and that of
common words; the second compares each document with its language's histograms
by the Jensen-Shannon distance (0 to 1).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kipimo.llm.storage import stored

WHITE = r"[ \t-\r]"  # space, and tab to carriage return
SYMBOLS = r"[#*$%&|<>]"
CHARACTER_CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "symbol": SYMBOLS, "exclamation": "!",
                     "point": r"[.,;:?'\"()-]"}

# Frequent function words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "on", "as", "are", "with", "this", "by", "from"],
    "de": ["der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "ist", "im", "dem", "nicht", "ein", "eine", "auf"],
    "fr": ["de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "dans", "que", "est", "pour", "qui", "par"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por", "con", "una", "para", "es"],
}
BINS = max(map(len, COMMON_WORDS.values())) + 1  # one for all other words


@dataclass(frozen=True)
class Limits:
    """When a text is rejected. The distances apply from ``judged_words`` words on."""

    least_words: int = 10
    most_repeated_percent: int = 20
    judged_words: int = 30
    character_distance: float = 0.18
    word_distance: float = 0.55
    languages: int = 1000  # the most frequent languages get histograms of their own, other texts share one


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than white space. Null has none."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) > 0, F.split(bare, WHITE + "+")).otherwise(F.array().cast("array<string>"))


def _with_histograms(docs: DataFrame) -> DataFrame:
    """Add ``q_words``, ``q_symbols`` and the histograms ``q_characters`` and ``q_common``, as shares."""
    common = F.array().cast("array<string>")
    for lang, listed in COMMON_WORDS.items():
        common = F.when(F.col("q_lang") == lang, F.array(*map(F.lit, listed))).otherwise(common)
    every = sorted({w for listed in COMMON_WORDS.values() for w in listed})
    found = docs.withColumns({"q_words": words_of(F.col("q_text")), "q_listed": common, "q_rest0": F.coalesce("q_text", F.lit(""))})
    # No character is in two classes, so each class is looked for in what the ones before it leave.
    rests = [f"q_rest{k}" for k in range(len(CHARACTER_CLASSES) + 1)]
    for rest, left, c in zip(rests, rests[1:], CHARACTER_CLASSES.values()):
        found = found.withColumn(left, F.regexp_replace(rest, c + "+", ""))
    found = found.withColumn("q_counts", F.array(*[F.length(a) - F.length(b) for a, b in zip(rests, rests[1:])])).drop(*rests)
    found = found.withColumn("q_hits", F.filter("q_words", lambda w: w.isin(every)))
    found = found.withColumn("q_by_word", F.transform(
        "q_listed", lambda w: F.size("q_hits") - F.size(F.array_remove("q_hits", w))))
    inside = F.aggregate("q_by_word", F.lit(0), lambda a, b: a + b)
    total = F.aggregate("q_counts", F.lit(0), lambda a, b: a + b)
    return found.withColumns({
        "q_characters": F.transform("q_counts", lambda c: c / F.greatest(total, F.lit(1))),
        "q_common": F.transform(F.concat("q_by_word", F.array(F.size("q_words") - inside)),
                                lambda c: c / F.greatest(F.size("q_words"), F.lit(1))),
        "q_symbols": F.get("q_counts", F.lit(list(CHARACTER_CLASSES).index("symbol"))),
    }).drop("q_counts", "q_hits", "q_by_word", "q_listed")


def usual_histograms(docs: DataFrame, limits: Limits) -> DataFrame:
    """Usual histograms by language, and of all texts (language null), over all long enough documents.

    Each share is the median of the documents' shares, so that a large minority
    of junk doesn't move it; the shares are then scaled to a sum of 1.
    """
    judged = _with_histograms(docs).where(F.size("q_words") >= limits.judged_words)
    middle = lambda name, size: F.array(*[F.coalesce(F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000), F.lit(0.0)) for i in range(size)])
    rows = judged.rollup("q_lang").agg(
        F.count("*").alias("q_docs"), middle("q_characters", len(CHARACTER_CLASSES)).alias("q_usual_characters"),
        middle("q_common", BINS).alias("q_usual_common"), F.grouping("q_lang").alias("q_all"))
    rows = rows.where((F.col("q_all") == 1) | F.col("q_lang").isNotNull())
    for name in ("q_usual_characters", "q_usual_common"):
        total = F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
        rows = rows.withColumn(name, F.transform(name, lambda x: x / F.greatest(total, F.lit(1e-9))))
    return rows.orderBy(F.desc("q_all"), F.desc("q_docs"), "q_lang").limit(limits.languages + 1)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms (arrays of shares): the root of the divergence in bits."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(F.coalesce(a, F.lit(0.0)), (F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))) / 2)
                                           + part(F.coalesce(b, F.lit(0.0)), (F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _with_repeats(docs: DataFrame, window: int = 5) -> DataFrame:
    """Add ``q_repeated``: the words in windows that occur twice or more in their text, each word once."""
    starts = F.slice("q_words", F.lit(1), F.greatest(F.size("q_words") - window + 1, F.lit(0)))
    hashed = docs.withColumn("q_windows", F.transform(
        starts, lambda w, i: F.xxhash64(w, *[F.get("q_words", i + k) for k in range(1, window)])))
    # Only texts with a repeat pay for sorting: equal windows then lie side by side.
    repeats = F.size(F.array_distinct("q_windows")) < F.size("q_windows")
    placed = hashed.withColumn("q_sorted", F.when(repeats, F.array_sort(
        F.transform("q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("q_windows")
    same = lambda k, other: F.get("q_sorted", k)["h"] == F.get("q_sorted", other)["h"]
    twice = F.filter(F.transform("q_sorted", lambda s, k: F.when(
        F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)), s["i"])), lambda i: i.isNotNull())
    found = placed.withColumn("q_places", F.array_sort(twice)).drop("q_sorted")
    # A window covers its words up to the start of the next one.
    covered = F.aggregate(
        F.transform("q_places", lambda p, k: F.least(F.lit(window), F.coalesce(F.get("q_places", k + 1) - p, F.lit(window)))),
        F.lit(0), lambda a, b: a + b)
    return found.withColumn("q_repeated", F.coalesce(covered, F.lit(0)).cast("long")).drop("q_places")


def judge(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """Add counts, distances and the verdict to each document.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, character_distance, word_distance, kept. A null text counts
    as one without words, and fails. A null or rare language is compared with
    the histograms of all texts; without any long enough text there are none, and only the counts decide. Equal rows get equal verdicts.
    Columns that have the name of a new one are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance",
           "word_distance", "kept"]
    own = [c for c in docs.columns if c.lower() not in new]
    given = docs.withColumns({"q_text": F.col(f"`{text_col}`").cast("string"), "q_lang": F.col(f"`{lang_col}`").cast("string")})
    usual = stored(usual_histograms(given.select("q_text", "q_lang"), limits), "usual-histograms")
    by_lang = F.broadcast(usual.where("q_all = 0").select("q_lang", "q_usual_characters", "q_usual_common"))
    of_all = F.broadcast(usual.where("q_all = 1").select(
        F.lit(1).alias("q_one"), F.col("q_usual_characters").alias("q_all_characters"), F.col("q_usual_common").alias("q_all_common")))

    text = F.coalesce("q_text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    found = _with_repeats(_with_histograms(given)).withColumn("q_lines", lines).withColumn("q_one", F.lit(1))
    found = found.join(by_lang, "q_lang", "left").join(of_all, "q_one", "left").withColumns({
        "n_words": F.size("q_words").cast("long"),
        "word_chars": F.length(F.array_join("q_words", "")).cast("long"),
        "n_symbols": F.col("q_symbols").cast("long"),
        "n_dup_lines": (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"),
        "n_repeat_words": F.col("q_repeated"),
        "character_distance": divergence(F.col("q_characters"), F.coalesce("q_usual_characters", "q_all_characters")),
        "word_distance": F.when(F.size("q_common") > 1, divergence(F.col("q_common"), F.col("q_usual_common"))),
    })
    failed = (F.col("n_words") < limits.least_words) | (100 * F.col("n_repeat_words") > limits.most_repeated_percent * F.col("n_words"))
    unlike = (F.col("n_words") >= limits.judged_words) & (
        F.coalesce(F.col("character_distance") > limits.character_distance, F.lit(False))
        | F.coalesce(F.col("word_distance") > limits.word_distance, F.lit(False)))
    # The row number is always 0 or more. It keeps the optimizer from copying all of the above into a filter on the
    # verdict, once for each use.
    found = found.withColumn("base_failed", failed & (F.monotonically_increasing_id() >= 0))
    found = found.withColumn("kept", ~F.col("base_failed") & ~unlike)
    return found.select(*[F.col(f"`{c}`") for c in own], *new)
