"""Quality rules for web text: a table of thresholds compiled into one projection, without user functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Frequent function words of the languages the rules are meant for.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "with", "be", "have"],
    "de": ["der", "die", "das", "und", "in", "zu", "von", "mit", "ist", "nicht", "den"],
    "fr": ["le", "la", "les", "de", "et", "des", "un", "une", "est", "que", "pour"],
    "es": ["el", "la", "los", "de", "que", "y", "en", "un", "una", "por", "se"],
}


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure``, an SQL expression over the counts, lies within the bounds (both inclusive)."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "word_chars / greatest(n_words, 1)", 3, 12),
    Rule("symbol_ratio", "n_symbols / greatest(n_words, 1)", high=0.1),
    Rule("stop_words", "n_stop_words / greatest(n_words, 1)", low=0.05),
    Rule("duplicate_lines", "n_dup_lines / greatest(n_lines, 1)", high=0.5),
    Rule("bullet_lines", "n_bullet_lines / greatest(n_lines, 1)", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines / greatest(n_lines, 1)", high=0.3),
)


def _repeated_words(windows: Column, ranked: Column) -> Column:
    """Words covered by the windows that ``ranked`` (sorted (hash, position) pairs) holds twice or more."""
    twice = F.filter(ranked, lambda w, i: (F.get(ranked, i - 1)["h"] == w["h"]).eqNullSafe(True)
                     | (F.get(ranked, i + 1)["h"] == w["h"]).eqNullSafe(True))
    return F.sort_array(F.transform(twice, lambda w: w["at"]))


def counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that rules refer to, of every row.

    Null text has no words. A word belongs to a repeated window if some
    three-word window that contains it occurs again in the text. Stop words count
    in any case, each time they occur. Windows are
    compared by 64-bit hashes; sorting them keeps long texts from quadratic work.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    read = text.select("doc_id", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    hashes = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    stop = sorted({w for ws in STOP_WORDS.values() for w in ws})
    counted = read.select(
        "doc_id", hashes.alias("hashes"), F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(stop))).alias("n_stop_words"),
        F.size(F.filter(lines, lambda line: F.ltrim(line).rlike("^[-*•]"))).alias("n_bullet_lines"),
        F.size(F.filter(lines, lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))).alias("n_ellipsis_lines"))
    found = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ranked = counted.withColumn("ranked", F.when(found, F.sort_array(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))).drop("hashes")
    placed = ranked.withColumn("places", _repeated_words(F.col("ranked"), F.col("ranked"))).drop("ranked")
    places = F.col("places")
    reach = F.transform(places, lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get(places, i - 1), at - 3)))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda total, more: total + more)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("places")


def verdicts(rules: Sequence[Rule] = RULES) -> list[Column]:
    """One boolean column per rule, true where the text passes."""
    columns = []
    for rule in rules:
        value = F.expr(rule.measure)
        passes = F.lit(True)
        if rule.low is not None:
            passes = passes & (value >= rule.low)
        if rule.high is not None:
            passes = passes & (value <= rule.high)
        columns.append(passes.alias(f"{rule.name}_ok"))
    return columns


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts, base check, a column per rule and the verdict ``kept`` of every row of ``docs`` (doc_id, text).

    The base check fails texts under ``min_words`` words and those of which
    more than ``most_repeated`` percent of the words stand in repeated windows.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    checked = counts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  failed.alias("base_failed"), *verdicts(rules))
    kept = ~F.col("base_failed")
    for rule in rules:
        kept = kept & F.col(f"{rule.name}_ok")
    return checked.withColumn("kept", kept)
