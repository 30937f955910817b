"""Finds passwords, keys and other secrets in texts, with built-in functions only.

Three patterns find assignments of secrets, access keys and long hexadecimal
strings. Other secrets show by how random they look: a window slides over each
long unbroken string, and the Shannon entropy of its characters is kept up to
date from the counts of the one character that leaves and the one that enters.
A string whose highest entropy reaches the limit of its character class is a
secret, unless an allow-list names it. Strings shorter than the window are scored
as a whole, with a limit that is lower as their highest possible entropy is. Positions count code points.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common

# Name, separator and value of an assignment. The second group is the value.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_STRING = "(?<![0-9a-f])[0-9a-f]{32,}"

# Characters in the sliding window, and of the shortest candidates.
WINDOW = 24
SHORTEST = 16

# More than any text holds.
MOST_CHARACTERS = (1 << 31) - 1


class CharacterClass(NamedTuple):
    """Strings of one alphabet and the bits a character from which they look random."""

    kind: str
    characters: str
    limit: float


CLASSES = (CharacterClass("random_hex", "0-9A-Fa-f", 3.0),
           CharacterClass("random_text", "A-Za-z0-9+/_=-", 3.9))

# Strings that are no secrets however random they look: plain words and
# numbers, strings without a digit or without a letter, and UUIDs.
ALLOWED = ("[^0-9]+", "[^A-Za-z]+", "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")

# Short strings that are none either: words and numbers joined by signs, as in paths.
JOINED_WORDS = "^[+/_=-]*([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$"

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", *(c.kind for c in CLASSES))
BASE_KINDS = KINDS[:3]

SPANS = "array<struct<start:int,kind:int,end:int>>"
MASK = "[secret]"


def _spans(text: Column, kind: str, pattern: str, keep: Column, found: Column) -> Column:
    """Spans of all matches of ``pattern``; ``found`` holds the matches with
    whether to ``keep`` each. A match begins after the gaps and matches before."""
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap"), keep.alias("keep"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = (start + F.length(x["match"])).cast("int")
        span = F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"),
                        F.when(x["keep"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    all_spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), all_spans).otherwise(none)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _count(text: Column, character: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, character, F.lit("")))


def _weight(count: Column) -> Column:
    """count * log2(count), the part of a character in the entropy sum."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _weights(string: Column) -> Column:
    """Sum of the weights of all characters."""
    return F.aggregate(F.array_distinct(F.split(string, "")), F.lit(0.0),
                       lambda total, c: total + F.when(c != "", _weight(_count(string, c))).otherwise(0.0))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of ``string``.

    The first window is counted whole. Each step then removes one character
    and adds one, which changes only the counts of these two. The window moves
    along as a short string of its own, so the time grows with the length of
    ``string`` and no faster. Shorter strings have entropy 0.
    """
    first = F.substring(string, 1, window)
    whole = _weights(first)

    def step(state: Column, enters: Column) -> Column:
        stays = state["window"].substr(2, window - 1)
        gone, new = _count(stays, F.left(state["window"], F.lit(1))), _count(stays, enters)
        total = state["total"] - _weight(gone + 1) + _weight(gone) + _weight(new + 1) - _weight(new)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"),
                        F.concat(stays, enters).alias("window"))

    rest = F.when(F.length(string) > window, F.split(F.substring(string, window + 1, MOST_CHARACTERS), "")).otherwise(
        F.array().cast("array<string>"))
    start = F.struct(whole.alias("total"), whole.alias("least"), first.alias("window"))
    least = F.aggregate(F.filter(rest, lambda c: c != ""), start, step, lambda s: s["least"])
    return F.when(F.length(string) >= window, math.log2(window) - least / window).otherwise(0.0)


def looks_random(string: Column, limit: float) -> Column:
    """Whether the entropy of ``string`` reaches ``limit``, which holds for a whole window."""
    length = F.length(string)
    short = F.log2(length) - _weights(string) / length >= limit / math.log2(WINDOW) * F.log2(length)
    return F.when(length >= WINDOW, highest_entropy(string) >= limit).otherwise(short & ~string.rlike(JOINED_WORDS))


def find_secrets(docs: DataFrame, spans: str = "spans", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add column ``spans``: the secrets in ``text`` as (start, kind, end).

    ``kind`` is a place in ``KINDS``; ends are exclusive; spans are sorted by
    start and kind. Strings that match one of the ``allowed`` patterns as a
    whole, and those that overlap a span of the three patterns, add no span of
    their own. Null and empty texts have no spans. All columns of ``docs`` stay, but
    for one that is named like the new one, which is replaced.
    """
    text = common.text_or_empty()
    assigned = _matches(text, ASSIGNMENT)
    long_value = F.transform(_matches(text, ASSIGNMENT, 2), lambda v: F.length(v) >= ASSIGNED_LENGTH)

    def all_of(kind: str, pattern: str) -> Column:
        found = _matches(text, pattern)
        return _spans(text, kind, pattern, F.transform(found, lambda _: F.lit(True)), found)

    based = docs.withColumn(spans, F.concat(_spans(text, "assign", ASSIGNMENT, long_value, assigned),
                                            all_of("access", ACCESS_KEY), all_of("hex", HEX_STRING)))
    allow = "^(" + "|".join(f"(?:{p})" for p in allowed) + ")$"

    def random_strings(c: CharacterClass) -> Column:
        # Short ones must not be part of a longer string of the widest class.
        widest = CLASSES[-1].characters
        pattern = (f"(?<![{c.characters}])[{c.characters}]{{{WINDOW},}}"
                   f"|(?<![{widest}])[{c.characters}]{{{SHORTEST},{WINDOW - 1}}}(?![{widest}])")
        found = _matches(text, pattern)
        keep = F.transform(found, lambda s: looks_random(s, c.limit) & ~s.rlike(allow) if allowed
                           else looks_random(s, c.limit))
        return _spans(text, c.kind, pattern, keep, found)

    def new(earlier: Column, more: Column) -> Column:
        return F.filter(more, lambda m: ~F.exists(earlier, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))

    for c in CLASSES:
        based = based.withColumn(spans, F.concat(spans, new(F.col(spans), random_strings(c))))
    return based.withColumn(spans, F.sort_array(spans))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each secret in ``text`` by ``mask``; overlapping secrets become one.

    Texts without secrets, null ones included, stay as they are, and so do all
    other columns.
    """
    spans = "__secret_spans"
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        kept = F.array(text.substr(state["at"] + 1, s["start"] - state["at"]))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["kept"], kept).alias("kept"))
                      ).otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["kept"].alias("kept")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    masked = F.aggregate(spans, start, step, lambda s: F.array_join(
        F.concat(s["kept"], F.array(text.substr(s["at"] + 1, F.length(text)))), mask))
    return (find_secrets(docs, spans)
            .withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of their spans and all spans."""
    found = find_secrets(common.read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
