"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

Everything is a built-in column expression, so a scan, the measures and the verdict run in one stage on the JVM
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8

#: Frequent function words of the languages the rules know.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are or an at from not have",
    "de": "die der und in den von das zu sich mit auf des für nicht ist dem im ein eine als auch es an",
    "fr": "de la le et en des les un du une que est pour dans qui par au sur pas ne ce il plus",
    "es": "de la que el en y los las se del un por con no para su una al lo como más es",
}


class Rule(NamedTuple):
    """Reject a text whose ``measure`` lies outside ``[low, high]`` once it has ``min_words`` words."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0
    for_languages: frozenset[str] | None = None  # texts known to be in another language pass


#: Measures are per word, per line or plain counts; see ``measures``.
RULES = [
    Rule("too_short", "n_words", low=20),
    Rule("repeated_windows", "repeat_word_ratio", high=0.3),
    Rule("word_length", "mean_word_length", low=2.5, high=12, min_words=1),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("no_stop_words", "stop_word_ratio", low=0.04, min_words=40, for_languages=frozenset(STOP_WORDS)),
    Rule("stuttering", "stutter_ratio", high=0.3),
    Rule("duplicate_lines", "duplicate_line_ratio", high=0.5),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in some window of WINDOW words occurring at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            # An entry repeats when a neighbour in hash order has the same hash.
            last = F.size(pairs) - 1
            same = F.filter(pairs, lambda p, k: (
                (k > 0) & (F.get(pairs, k - 1)["h"] == p["h"])
                | (k < last) & (F.get(pairs, k + 1)["h"] == p["h"])))
            return F.sort_array(F.transform(same, lambda p: p["i"]))

        union = F.aggregate(
            let(ordered, starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n"),
                                    (i + WINDOW).alias("end")))["n"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(union)

    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(hashes) < WINDOW, F.lit(0)).otherwise(let(windows, covered))


def _word_measures(words: Column) -> Column:
    stops = sorted({w for v in STOP_WORDS.values() for w in v.split()})
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(h).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(stops))).alias("n_stop_words"),
        F.size(F.filter(h, lambda x, i: (i > 0) & (F.get(h, i - 1) == x))).alias("n_stutters")))


def measures(text: Column) -> Column:
    """Counts of one text as a struct.

    A word is a run of characters other than the ASCII white space; a null text has none.  ``n_repeat_words``
    counts the words in 8-word windows found twice or more in the text, and ``n_dup_lines`` the lines with a
    word that equal an earlier line.  Windows are compared by 64-bit hashes of their words.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return F.struct(
        let(words, _word_measures).alias("w"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"))


def _language(docs: DataFrame) -> Column:
    return docs["lang"] if "lang" in docs.columns else F.lit(None).cast("string")


def broken_rules(counts: Column, lang: Column, rules: list[Rule] = RULES) -> Column:
    """Names of the rules that a text with these ``measures`` and this language (null: unknown) breaks."""
    n = F.greatest(counts["w"]["n_words"], F.lit(1))
    values = {
        "n_words": counts["w"]["n_words"],
        "mean_word_length": counts["w"]["word_chars"] / n,
        "symbol_ratio": counts["n_symbols"] / n,
        "stop_word_ratio": counts["w"]["n_stop_words"] / n,
        "repeat_word_ratio": counts["w"]["n_repeat_words"] / n,
        "stutter_ratio": counts["w"]["n_stutters"] / n,
        "duplicate_line_ratio": (counts["l"]["n"] - counts["l"]["distinct"]) / F.greatest(counts["l"]["n"], F.lit(1)),
    }
    tests = []
    for rule in rules:
        value, bad = values[rule.measure], F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        if rule.for_languages is not None:
            bad = bad & (lang.isNull() | lang.isin(sorted(rule.for_languages)))
        tests.append(F.when(bad & (counts["w"]["n_words"] >= rule.min_words), F.lit(rule.name)))
    return F.array_compact(F.array(*tests))


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Measure every document and apply the rules.

    Needs ``doc_id`` and ``text``.  Stop words say nothing about texts whose ``lang`` names a language without a list,
    so these are judged by the other rules.  One row per input row: ``doc_id``, the counts of ``measures``, the
    ``broken_rules`` and ``kept`` (no rule broken).  Null and empty texts have zero words and are rejected as
    too short; repeated rows are judged alike; an empty table gives no rows.
    """
    counted = docs.select("doc_id", measures(F.col("text")).alias("m"), _language(docs).alias("lang"))
    m = F.col("m")
    judged = counted.select(
        "doc_id", m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), (m["l"]["n"] - m["l"]["distinct"]).cast("long").alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words"), broken_rules(m, F.col("lang"), rules).alias("broken_rules"))
    return judged.withColumn("kept", F.size("broken_rules") == 0)


def keep_good(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with their columns unchanged.  The edge cases are those of ``judge_quality``."""
    return docs.filter(F.size(let(measures(docs["text"]), lambda m: broken_rules(m, _language(docs), rules))) == 0)
