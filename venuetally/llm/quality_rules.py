"""Rejects texts by a table of thresholds, compiled into one Spark projection.

Each measure is a built-in expression over the text's words and lines, and each
rule bounds one measure. Changing the table changes the projection; there are
no user functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

# Frequent short words of English, French, German and Spanish prose.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this",
    "to", "was", "with",
    "au", "ce", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour",
    "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "al", "con", "del", "el", "es", "las", "los", "no", "por", "se", "su", "una", "y",
)

# Letters that these languages don't use. Texts with more than this share of them
# are in another language, whose stop words aren't known.
OTHER_LETTERS = r"[\p{L}&&[^a-zA-ZªºßàâäæçèéêëîïôöùûüÿœáíñóúÀÂÄÆÇÈÉÊËÎÏÔÖÙÛÜŸŒÁÍÑÓÚẞ]]"
MOST_OTHER_LETTERS = 0.02

# Texts shorter than this, or with more of their words in repeated three-word
# windows than this share, are never kept.
LEAST_WORDS = 50
MOST_REPEATED = 0.5


class Rule(NamedTuple):
    """Texts whose ``measure`` lies outside ``least`` to ``most`` are rejected."""

    measure: str
    least: float = -math.inf
    most: float = math.inf


RULES = (
    Rule("word_length", 2, 12),         # mean characters of a word
    Rule("symbol_ratio", most=0.1),     # symbols for each word
    Rule("stop_word_ratio", 0.04),      # share of words that are stop words
    Rule("dup_line_ratio", most=0.5),   # share of lines that repeat an earlier one
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, wherever the optimizer moves it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of the words are in three-word windows that occur twice or more."""
    # Windows as (hash, place), sorted, so that equal ones stand side by side.
    window = lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("hash"), i.alias("at"))
    windows = F.when(F.size(words) >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
                     ).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))

    def covered(sorted_: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(sorted_, i)["hash"] == w["hash"], F.lit(False))
        found = F.sort_array(F.transform(F.filter(sorted_, lambda w, i: same(w, i - 1) | same(w, i + 1)),
                                         lambda w: w["at"]))
        # Each window covers three places, less those that the one before covers.
        return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")), lambda s: s["n"])

    return bound(windows, covered)


def counts(text: Column) -> Column:
    """What the rules build on, counted over the whole text, as one struct.

    n_words and word_chars (their code points), n_symbols, n_lines (with a
    word), n_dup_lines (equal to an earlier one), n_repeat_words (in a
    three-word window that occurs twice or more), n_stop_words (in any case) and
    n_other_letters (of languages without stop words here), all long.
    A null text counts as empty.
    """
    def count(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        return F.struct(*(v.cast("long").alias(k) for k, v in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_other_letters": F.length(text) - F.length(F.regexp_replace(text, OTHER_LETTERS, "")),
        }.items()))

    whole = F.coalesce(text, F.lit(""))
    return bound(F.struct(
        whole.alias("text"), F.array_remove(F.split(whole, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)).alias("lines")), count)


def ratios(of: Column) -> dict[str, Column]:
    """The measures that rules may name; null where a text has no words or lines,
    and for stop words where it's in a language without a list of them."""
    share = lambda part, whole: F.try_divide(of[part], of[whole])
    return {
        "n_words": of["n_words"].cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"),
        "stop_word_ratio": F.when(of["n_other_letters"] <= MOST_OTHER_LETTERS * of["word_chars"],
                                  share("n_stop_words", "n_words")),
        "dup_line_ratio": share("n_dup_lines", "n_lines"),
        "repeat_ratio": share("n_repeat_words", "n_words"),
    }


def verdict(of: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """(base_failed, kept) for ``counts``: too short or too repetitive texts
    fail; others are kept if they break no rule. A null measure breaks none."""
    failed = (of["n_words"] < LEAST_WORDS) | (of["n_repeat_words"] > MOST_REPEATED * of["n_words"])
    measures, kept = ratios(of), ~failed
    for rule in rules:
        if rule.least > -math.inf:
            kept &= F.coalesce(measures[rule.measure] >= rule.least, F.lit(True))
        if rule.most < math.inf:
            kept &= F.coalesce(measures[rule.measure] <= rule.most, F.lit(True))
    return F.struct(failed.alias("base_failed"), kept.alias("kept"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id with the counts of ``text``, base_failed and kept.

    Empty and null texts fail. Repeated rows are judged each, and an empty
    table gives no rows.
    """
    judged = bound(counts(F.col("text")), lambda c: F.struct(c.alias("counts"), verdict(c, rules).alias("verdict")))
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.counts.*", "judged.verdict.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` the rules keep, with all columns."""
    return docs.filter(bound(counts(F.col("text")), lambda c: verdict(c, rules)["kept"]))


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = common.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept")
