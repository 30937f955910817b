"""Packs documents into token sequences of a fixed length.

The lengths of all pieces are counted into a histogram of at most
``capacity`` entries, whatever the size of the corpus. On it, patterns of a few
lengths that fill a sequence exactly are enumerated, non-negative least squares
finds how often to repeat each so that together they use up the histogram, and
the repeat counts are rounded. Pieces left over go, longest first, to the open
sequence with the least room that still takes them. The plan that results maps
runs of equal lengths to sequences; Spark numbers the pieces of each length and
looks their places up in it.
"""

from __future__ import annotations

import bisect
import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.llm.tokens import encoder, tokenizer_file
from venuetally.session import materialize

CAPACITY = 4096

# Patterns hold up to three pieces: what a piece leaves of a sequence is taken by
# one piece, or split between two in so many ways.
SPLITS = 4

# Passes over all patterns when their repeat counts are fitted.
SWEEPS = 40

# Length and number of a piece in one key: more than any count of equal lengths.
LENGTH_KEY = 1 << 45

PIECES = "piece int, start long, length long, ids_crc32 long"
PLACES = "sequence_id long, offset long"


def length_patterns(lengths: set[int], capacity: int) -> list[tuple[int, ...]]:
    """Patterns of up to three of the ``lengths`` that fill a sequence exactly."""
    found = {(capacity,), *((a, capacity - a) for a in lengths if 2 * a >= capacity)}
    for a in lengths:
        for part in range(1, SPLITS + 1):
            b = (capacity - a) * part // (2 * SPLITS)
            found.add(tuple(sorted((a, b, capacity - a - b), reverse=True)))
    return sorted((p for p in found if lengths.issuperset(p)), key=lambda p: (len(p), p))


def pattern_repeats(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """How often to repeat each pattern, by non-negative least squares.

    The repeat counts x >= 0 minimise the squared difference between the
    histogram and the pieces that the patterns use. Each pattern in turn gets
    the best count for what the others leave, again and again; the counts are
    rounded down at the end.
    """
    patterns = [Counter(p) for p in length_patterns(set(histogram), capacity)]
    repeats = [0.0] * len(patterns)
    rest = {length: float(count) for length, count in histogram.items()}
    for _ in range(SWEEPS):
        for i, pattern in enumerate(patterns):
            gain = sum(rest[n] * times for n, times in pattern.items())
            new = max(0.0, repeats[i] + gain / sum(times * times for times in pattern.values()))
            if new != repeats[i]:
                for n, times in pattern.items():
                    rest[n] -= (new - repeats[i]) * times
                repeats[i] = new
    return [(p, int(x)) for p, x in zip(patterns, repeats) if x >= 1]


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: those from number ``first`` on go
    to as many sequences from ``sequence_id`` on, at ``offset``.

    A run of sequences with equal contents is one entry, so the work and the
    plan depend on the number of different lengths, not of pieces.
    """
    left = Counter({length: count for length, count in histogram.items() if count > 0})
    # Runs of sequences by their room: contents (length, pieces of it) and count.
    runs: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = defaultdict(list)
    for pattern, repeats in pattern_repeats(left, capacity):
        many = min(repeats, *(left[length] // times for length, times in pattern.items()))
        if many:
            runs[0].append((tuple(pattern.items()), many))
            left.subtract({length: many * times for length, times in pattern.items()})

    rooms = sorted(runs)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, contents, many = capacity, (), -(-count // (capacity // length))
            else:
                room = rooms[at]
                contents, many = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            each = min(room // length, count)
            filled = min(many, count // each)
            count -= filled * each
            if contents and many > filled:
                runs[room].append((contents, many - filled))
                if len(runs[room]) == 1:
                    bisect.insort(rooms, room)
            now = room - each * length
            runs[now].append(((*contents, (length, each)), filled))
            if len(runs[now]) == 1:
                bisect.insort(rooms, now)

    plan, sequence, used = [], 0, Counter()
    for contents, many in itertools.chain.from_iterable(runs.values()):
        offset = 0
        for length, times in contents:
            for _ in range(times):
                plan.append((length, used[length], sequence, offset))
                used[length] += many
                offset += length
        sequence += many
    return pd.DataFrame(plan, columns=["length", "first", "sequence_id", "offset"]).sort_values(["length", "first"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document is its ids and the id that ends it; only longer ones than
    ``capacity`` are cut. A null text counts as empty and makes one piece.
    """
    @F.pandas_udf(f"array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer).document

        def pieces(text: str | None) -> list[tuple[int, int, int, int]]:
            ids = encode(text)
            return [(i, at, len(part := ids[at:at + capacity]), zlib.crc32(part.tobytes()))
                    for i, at in enumerate(range(0, len(ids), capacity))]

        return texts.map(pieces)

    return docs.select("doc_id", F.inline(cut("text")))


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a written table of pieces with a length.

    The histogram and the plan made of it are all that passes through the
    driver; both are bounded by ``capacity``, not by the number of pieces.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, capacity)
    starts = plan["length"].to_numpy(np.int64) * LENGTH_KEY + plan["first"].to_numpy(np.int64)
    first, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("first", "sequence_id", "offset"))

    @F.pandas_udf(f"struct<{PLACES.replace(' ', ':').replace(',:', ',')}>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * LENGTH_KEY + number.to_numpy()
        at = np.searchsorted(starts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    numbered = common.number_within(pieces, ["length"], ["doc_id", "piece"], "__number")
    return (numbered.withColumn("__place", place("length", "__number"))
            .select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of ``capacity`` tokens.

    One row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Null and empty texts hold the end id alone,
    repeated rows are packed each, and an empty table gives no rows. Other
    columns of ``docs`` are not read.
    """
    return place_pieces(materialize(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(common.read_table(spark, tables_dir, "documents"), tokenizer_file())
