"""Finds stretches of text in which the same words come again and again.

A run is a stretch of words with a smallest period q: words q apart are the same,
and no neighbouring word continues the pattern. Runs are found from the suffixes of
a text, i.e. the word sequences that begin at each of its positions:

1. Only positions whose next few words occur again in the same text can begin a
   run; the others are left out.
2. The suffixes left are sorted by comparing ever longer stretches, and the words
   that neighbours have in common are counted.
3. Suffixes are united into classes by decreasing common length, as Kruskal's
   algorithm unites trees. Each class keeps its positions in order. Two positions that
   become neighbours in a class have exactly the current length in common; if their
   distance is small against it, they lie in a run whose period is that distance.

Words are what stands between ASCII white space.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4

# Texts are searched together until they hold this many words.
WORDS_AT_ONCE = 500_000

RUNS = "array<struct<start:long,length:long,period:long>>"
Run = tuple[int, int, int]  # start, length, period


def least_common(repeats: int) -> int:
    """Words that the first two periods of any run have in common at least."""
    return min(max(LEAST_WORDS - period, (repeats - 1) * period) for period in range(1, LEAST_WORDS))


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal keys, from 0 in the order of the keys."""
    return np.unique(keys, return_inverse=True)[1]


def _repeated(words: np.ndarray, texts: np.ndarray, least: int) -> np.ndarray:
    """Positions whose next ``least`` words occur again in the same text."""
    at, classes = np.arange(len(words) - least), texts[:len(words) - least]
    for i in range(least):
        classes = _numbered(classes * len(words) + words[at + i])
        again = np.bincount(classes, minlength=1)[classes] > 1
        at, classes = at[again], classes[again]
    return at


def _sorted_suffixes(words: np.ndarray, texts: np.ndarray, repeated: np.ndarray, least: int) -> np.ndarray:
    """The repeated positions and those that decide their order, sorted by text and suffix."""
    needed = np.zeros(len(words), dtype=bool)
    for i in range(least + 1):
        needed[repeated + i] = True
    at = np.flatnonzero(needed[:len(words) - least])
    keys = [words[at + i] for i in reversed(range(least))] + [texts[at]]
    order = np.lexsort(keys)
    suffixes = at[order]
    new = np.zeros(len(at), dtype=bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    # The rank of a class of equal stretches is the place of its first suffix.
    places = np.arange(len(at))
    rank = np.full(len(words) + 1, -1)
    rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
    length = least
    while True:
        mine = rank[suffixes]
        open_ = np.flatnonzero(np.bincount(mine, minlength=1)[mine] > 1)
        if not len(open_):
            return suffixes
        left = suffixes[open_]
        first, second = rank[left], rank[left + length]
        order = np.lexsort((second, first))
        left, first, second = left[order], first[order], second[order]
        suffixes[open_] = left
        new = np.append(True, (np.diff(first) != 0) | (np.diff(second) != 0))
        rank[left] = open_[np.maximum.accumulate(np.where(new, np.arange(len(left)), 0))]
        length *= 2


def _common_lengths(words: list[int], suffixes: np.ndarray, least: int) -> np.ndarray:
    """Words that each sorted suffix has in common with the one before, 0 below ``least``."""
    common = np.zeros(len(suffixes), dtype=np.int64)
    by_position = np.argsort(suffixes)
    last, length = -2, 0
    for place, at in zip(by_position.tolist(), suffixes[by_position].tolist()):
        # The next position has at most one word less in common.
        length = length - 1 if at == last + 1 and length > least else 0
        last = at
        if place:
            other = int(suffixes[place - 1])
            while words[at + length] == words[other + length]:
                length += 1
            if length >= least:
                common[place] = length
        else:
            length = 0
    return common


def _seeded_runs(suffixes: np.ndarray, common: np.ndarray, repeats: int) -> Iterator[Run]:
    """Runs by uniting suffix classes in the order of decreasing common length."""
    parent = list(range(len(suffixes)))
    members = [[at] for at in suffixes.tolist()]

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    starts: dict[tuple[int, int], int] = {}  # (end, period) -> first start
    places = np.flatnonzero(common)
    places = places[np.argsort(-common[places], kind="stable")]
    for place, length in zip(places.tolist(), common[places].tolist()):
        large, small = find(place - 1), find(place)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        positions, widest = members[large], length // (repeats - 1)
        last = None
        for at in members[small]:
            i = bisect_left(positions, at)
            # Only positions of different classes have just this length in common.
            pairs = [(positions[i - 1], at)] if i and positions[i - 1] != last else []
            if i < len(positions):
                pairs.append((at, positions[i]))
            for start, second in pairs:
                period = second - start
                if period <= widest and period + length >= LEAST_WORDS:
                    key = (second + length, period)
                    starts[key] = min(start, starts.get(key, start))
            positions.insert(i, at)
            last = at
        members[small] = []
    # While a class is still being united, positions with others between them are
    # neighbours for a time. They give multiples of the period inside the same run.
    end, first = None, 0
    for (stop, period), start in sorted(starts.items()):
        if stop != end or start < first:
            yield start, stop - start, period
            end, first = stop, start


def runs_of(texts: list[list[bytes]], repeats: int = LEAST_REPEATS) -> list[list[Run]]:
    """The runs (start, length, period) of each sequence of words, by start and period.

    A run has at least LEAST_WORDS words and ``repeats`` (2 or more) times its period.
    """
    numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    ids: list[int] = []
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    for i, words in enumerate(texts):
        ids.extend(map(numbers.__getitem__, words))
        ids.append(-1 - i)  # ends the text and equals no other word
    runs: list[list[Run]] = [[] for _ in texts]
    least = least_common(repeats)
    ids.extend(range(-len(texts) - least, -len(texts)))
    words = np.array(ids, dtype=np.int64)
    words -= words.min()
    starts = np.cumsum(sizes + 1) - sizes - 1
    of_text = np.append(np.repeat(np.arange(len(texts)), sizes + 1), np.full(least, len(texts)))
    repeated = _repeated(words, of_text, least)
    if len(repeated):
        suffixes = _sorted_suffixes(words, of_text, repeated, least)
        for start, length, period in _seeded_runs(suffixes, _common_lengths(ids, suffixes, least), repeats):
            text = int(of_text[start])
            runs[text].append((start - int(starts[text]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, without those that some run only repeats, joined by single spaces."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def find_runs(docs: DataFrame, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to documents with a ``text``.

    ``runs`` lists each run of at least six words and ``repeats`` times its period as
    (start, length, period), counted in words; ``collapsed`` is the text with each run
    cut to its first period and single spaces between words. Null and empty texts and
    those of white space alone have no words, no runs and an empty ``collapsed``. Each
    row counts on its own, so repeated rows get the same result. All columns of ``docs``
    stay, but for those with the names of the new ones, which are replaced.
    """
    found = f"struct<n_words:long,runs:{RUNS},collapsed:string>"

    @F.arrow_udf(found)
    def search(texts: pa.Array) -> pa.Array:
        rows, together, size = [], [], 0

        def finish() -> None:
            for words, runs in zip(together, runs_of(together, repeats)):
                rows.append({"n_words": len(words), "collapsed": collapsed(words, runs).decode(),
                             "runs": [dict(zip(("start", "length", "period"), r)) for r in runs]})
            together.clear()

        for text in texts.cast(pa.large_binary()):
            together.append((text.as_py() or b"").split())
            size += len(together[-1])
            if size >= WORDS_AT_ONCE:
                finish()
                size = 0
        finish()
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))

    names = ("n_words", "runs", "collapsed")
    kept = [c for c in docs.columns if c not in names]
    return (docs.withColumn("__found", search("text"))
            .select(*kept, *(F.col("__found")[name].alias(name) for name in names)))
