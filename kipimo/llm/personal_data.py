"""Personal data in texts, found by rules and by weakly supervised labelers.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
exact patterns. Passwords, keys and local phone numbers have no pattern of
their own, so candidates for them are judged by labelers that look at their
shape, at a list of telling words before them and at their context. Expectation
maximisation over the whole table's votes estimates how far each labeler can be
trusted, and a classifier learned from the resulting probabilities decides.

The work on texts is Spark column expressions; only counts of vote patterns, at
most 32 for each kind, come to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kipimo.llm.storage import stored

# Possessive runs keep the patterns linear. A local part starts where a run does, or right after the last match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BASE = ("email", "ip", "card", "phone")
CONTEXT = 30  # characters before a candidate that the labelers read


@dataclass(frozen=True)
class Kind:
    """A kind without a pattern of its own: candidates, and what its labelers look for."""

    name: str
    present: str
    candidate: str
    shape: str
    words: str
    context: str


KINDS = (
    Kind("secret", r"[A-Za-z0-9+/_-]{12}", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+",
         r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]+$",
         r"(?i)(password|passwd|pwd|passphrase|token|secret|api.?key|access.?key|private.?key|credential)", r"[=:]\s*[\"']?$"),
    Kind("local_phone", r"[0-9][ .-][0-9]{3}", r"(?<![0-9+.-])(?<![0-9+] )\(?[0-9]{3,4}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![0-9.-])",
         r"^(\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}$", r"(?i)\b(phone|tel|telephone|telefon|call|mobile|cell|fax|teléfono|téléphone)\b", r":\s*$"),
)
FEATURES = ("shape", "word", "context", "long", "quoted")


def matches(text: Column, pattern: str, present: Column) -> Column:
    """All matches of a pattern from the left, as (start, end, found), in characters.

    The pieces between the matches give their places. ``present`` is a cheap
    test without which the text is not searched.
    """
    kind = "array<struct<start:int,end:int,found:string>>"
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(between.alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("found"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(pair["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.when(present, F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(F.array().cast(kind))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _base_spans(text: Column) -> dict[str, Column]:
    digits = lambda span: F.regexp_replace(span["found"], "[^0-9]", "")
    return {
        "email": matches(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(matches(text, IP, text.rlike(r"[0-9]\.[0-9]")), lambda s: s["found"].rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")),
        "card": F.filter(matches(text, CARD, text.rlike(r"[0-9](?:[ -]?[0-9]){13}")),
                         lambda s: F.when(F.length(digits(s)).between(14, 19), _luhn(digits(s))).otherwise(False)),
        "phone": F.filter(matches(text, PHONE, F.contains(text, F.lit("+"))), lambda s: F.length(digits(s)).between(10, 15)),
    }


def _candidates(text: Column, kind: Kind, taken: Column) -> Column:
    """Candidates outside the spans already found, with the labelers' votes and other features."""
    free = F.filter(matches(text, kind.candidate, text.rlike(kind.present)),
                    lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    def judged(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["found"].rlike(kind.shape).cast("int").alias("shape"),
            before.rlike(kind.words).cast("int").alias("word"), before.rlike(kind.context).cast("int").alias("context"),
            (F.length(span["found"]) >= 16).cast("int").alias("long"), before.rlike("[\"']$").cast("int").alias("quoted"))

    return F.transform(free, judged)


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of each pattern of yes or no votes to be right, by expectation maximisation.

    Starts from labelers that are right four times in five and never lets one
    count against what it votes for.
    """
    labelers = len(next(iter(counts), ()))
    prior, hit, alarm = 0.5, [0.8] * labelers, [0.2] * labelers
    chance = dict.fromkeys(counts, 0.5)
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for j, vote in enumerate(votes):
                yes *= hit[j] if vote else 1 - hit[j]
                no *= alarm[j] if vote else 1 - alarm[j]
            chance[votes] = yes / (yes + no)
        right = sum(n * chance[v] for v, n in counts.items())
        wrong = sum(n * (1 - chance[v]) for v, n in counts.items())
        prior = min(0.95, max(0.05, (right + 1) / (right + wrong + 2)))
        for j in range(labelers):  # as if five earlier cases had borne out the start values
            hit[j] = (sum(n * chance[v] * v[j] for v, n in counts.items()) + 4) / (right + 5)
            alarm[j] = min((sum(n * (1 - chance[v]) * v[j] for v, n in counts.items()) + 1) / (wrong + 5), hit[j] - 0.01)
            alarm[j] = max(alarm[j], 0.001)
    return chance


def fit_classifier(rows: list[tuple[tuple[int, ...], float, int]], steps: int = 2000) -> list[float]:
    """Weights of a logistic model (first the constant) for features, probability and number of cases."""
    weights = [0.0] * (len(rows[0][0]) + 1)
    total = sum(n for _, _, n in rows)
    for _ in range(steps):
        slopes = [-0.001 * w for w in weights]
        for features, chance, n in rows:
            p = 1 / (1 + math.exp(-weights[0] - sum(w * x for w, x in zip(weights[1:], features, strict=True))))
            for k, x in enumerate((1, *features)):
                slopes[k] += n / total * (chance - p) * x
        weights = [w + 2 * s for w, s in zip(weights, slopes, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``added_spans``: arrays of (start, rank, end, kind), in order.

    Places are in characters from 0, the end exclusive. Null and empty texts
    have no spans; equal texts have equal ones. Spans of different kinds may
    overlap, but added ones lie outside the base spans. Columns with these names
    are replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("base_spans", "added_spans")]
    text = F.coalesce(F.col("pd_text"), F.lit(""))
    shaped = lambda spans, name, rank: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(name).alias("kind")))
    base = F.array_sort(F.concat(*[shaped(spans, name, i) for i, (name, spans) in enumerate(_base_spans(text).items())]))
    found = docs.select(*own, F.col(f"`{text_col}`").cast("string").alias("pd_text")).withColumn("base_spans", base)
    found = found.withColumns({f"pd_{kind.name}": _candidates(text, kind, F.col("base_spans")) for kind in KINDS})

    named = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), *[s[f].alias(f) for f in FEATURES])
    votes = F.concat(*[F.transform(f"pd_{kind.name}", named(kind.name)) for kind in KINDS])
    seen = stored(found.select(F.explode(votes).alias("v")).groupBy("v").agg(F.count("*").alias("n")).select("v.*", "n"), "label-votes").collect()
    added = []
    for rank, kind in enumerate(KINDS, len(BASE)):
        rows = [(tuple(row[f] for f in FEATURES), row.n) for row in seen if row.kind == kind.name]
        counts: dict[tuple[int, ...], int] = {}
        for features, n in rows:
            counts[features[:3]] = counts.get(features[:3], 0) + n
        if counts:
            chance = estimate_votes(counts)
            weights = fit_classifier([(features, chance[features[:3]], n) for features, n in rows])
            accepted = lambda w: lambda s: sum((F.lit(x) * s[f] for x, f in zip(w[1:], FEATURES, strict=True)), F.lit(w[0])) > 0
            added.append(shaped(F.filter(f"pd_{kind.name}", accepted(weights)), kind.name, rank))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return found.withColumn("added_spans", F.array_sort(F.concat(none, *added))).drop("pd_text", *[f"pd_{kind.name}" for kind in KINDS])
