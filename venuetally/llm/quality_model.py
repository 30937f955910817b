"""Scores texts with a logistic regression over hashed word n-grams.

The n-grams are of words and of their shapes: letters and digits stand for their
kind, other characters for themselves, and a word that repeats the one before has
a shape of its own. Weights are learned by follow-the-regularised-leader updates
(FTRL-proximal), in parallel on shards of the labelled documents, and averaged.
A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.llm.tokens import WordCache

# n-grams are hashed to 2 ** HASH_BITS weights.
HASH_BITS = 18

# At most about so many labelled documents are learned from, chosen by a hash
# of doc_id, in so many shards.
TRAINING_DOCUMENTS = 20_000
SHARDS = 8

# Learning rate and its start, L1 and L2 penalties, and passes over each shard.
ALPHA, BETA, L1, L2 = 0.5, 0.05, 1e-4, 1e-4
PASSES = 4

THRESHOLD = 0.7

REPEATED = np.uint64(zlib.crc32(b"repeated word"))
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = re.compile(r"(.)\1+")
KINDS = ((re.compile(r"\d+"), "0"), (re.compile(r"[^\W\d_]+"), lambda m: "a" if m[0].islower() else
                                     "A" if m[0].isupper() else "Aa"))


def shape(word: str) -> str:
    """The kinds of characters in a word, runs shortened: "Thing,***" is "Aa,*"."""
    for pattern, kind in KINDS:
        word = pattern.sub(kind, word)
    return RUNS.sub(r"\1", word)


def word_hashes(word: str) -> int:
    """The hash of a word's shape and, in the lower half, its own."""
    own, of_shape = (zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in (word, shape(word)))
    return of_shape << 32 | own


HASHES = WordCache(word_hashes)


def features(text: str | None) -> list[np.ndarray]:
    """Indices of the text's n-grams: words, word pairs, shapes and shape pairs."""
    words = (text or "").split()
    both = np.fromiter(map(HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    own, shapes = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
    shapes[1:][own[1:] == own[:-1]] = REPEATED
    found = []
    for salt, hashes in enumerate((own, shapes)):
        first = (hashes + np.uint64(2 * salt + 1)) * MIX
        second = (first[:-1] ^ (hashes[1:] + np.uint64(2 * salt + 2))) * MIX
        found += [first >> np.uint64(64 - HASH_BITS), second >> np.uint64(64 - HASH_BITS)]
    return found


def probability(weights: np.ndarray, text: str | None) -> float:
    """Score of one text: each kind of n-gram adds the mean of its weights. The
    last weight is the bias, the whole score of an empty text."""
    total = float(weights[-1]) + sum(float(weights[f].mean()) for f in features(text) if len(f))
    return float(1 / (1 + np.exp(-total)))


def learn(texts: list[str | None], labels: list[float]) -> np.ndarray:
    """Weights from FTRL-proximal updates, one document at a time."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rows = []
    for text in texts:
        parts = [f for f in features(text) if len(f)]
        index = np.concatenate([*parts, [len(z) - 1]]).astype(np.int64)
        value = np.concatenate([*(np.full(len(f), 1 / len(f)) for f in parts), [1.0]])
        at, place = np.unique(index, return_inverse=True)
        rows.append((at, np.bincount(place, value)))
    for _ in range(PASSES):
        for (at, x), label in zip(rows, labels):
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            root = np.sqrt(n[at])
            n[at] += gradient ** 2
            z[at] += gradient - (np.sqrt(n[at]) - root) / ALPHA * w
    return weights(slice(None))


def held_out() -> Column:
    """Whether a document's label is kept for testing: a quarter, by checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from the ``labels`` (doc_id, quality) that aren't held out.

    Labels without a value are left out; a document labelled twice counts with
    the mean. Without any label all weights are 0, which scores 0.5. The sample
    of labels is bounded by ``TRAINING_DOCUMENTS``, so it may be broadcast.
    """
    usable = (labels.filter("quality is not null and doc_id is not null").filter(~held_out())
              .groupBy("doc_id").agg(F.avg("quality").alias("label")))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, usable.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = usable.filter(place < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        order = shard["doc_id"].map(lambda i: zlib.crc32(b"%d" % i)).sort_values(kind="stable").index
        shard = shard.loc[order]
        found = learn(shard["text"].tolist(), shard["label"].tolist())
        return pd.DataFrame({"weights": [found.astype("<f4").tobytes()]})

    parts = (rows.groupBy(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(SHARDS)).alias("shard"))
             .applyInPandas(fit, "weights binary").collect())
    if not parts:
        return np.zeros((1 << HASH_BITS) + 1)
    return np.mean([np.frombuffer(p["weights"], dtype="<f4") for p in parts], axis=0)


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add column ``name``: how likely ``text`` is of good quality, from 0 to 1.

    Null and empty texts get the score of the bias. All columns stay, but for one that is
    named like the new one, which is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(shared.value, t) for t in texts], dtype="float64")

    return docs.withColumn(name, of("text"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = common.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, common.read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
