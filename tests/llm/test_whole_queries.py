"""Every column of the queries over whole tables, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from venuetally.llm import (packing, quality_model, quality_rules, secret_scan, sharding, simhash, token_records,
                            vector_search)
from venuetally.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def result(df, types):
    """Rows by the first column, once names and types are as expected."""
    assert dict(df.dtypes) == types and df.columns == list(types)
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_secret_spans(spark, tables, texts):
    found = result(secret_scan.secret_spans(spark, tables), {
        "doc_id": "bigint", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string",
        "spans": "string"})
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        counts = Counter(kind for *_, kind in spans)
        *digests, all_spans = found[doc_id]
        assert digests == [*(counts[kind] for kind in SECRETS), hashlib.sha256(",".join(listed).encode()).hexdigest()]
        assert set(listed) <= set(all_spans.split(","))


def test_recorded_documents(spark, tables, token_ids):
    found = result(token_records.recorded_documents(spark, tables),
                   {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"})
    start, want = 0, {}
    for doc_id, ids in sorted(token_ids.items()):
        want[doc_id] = start, len(ids), checksum(ids)
        start += len(ids)
    assert found == want


def test_packed_documents(spark, tables, token_ids):
    df = packing.packed_documents(spark, tables)
    assert dict(df.dtypes) == {"doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint",
                               "ids_crc32": "bigint", "sequence_id": "bigint", "offset": "bigint"}
    rows = df.collect()
    want = {(doc_id, at // 4096, at, len(ids[at:at + 4096]), checksum(ids[at:at + 4096]))
            for doc_id, ids in token_ids.items() for at in range(0, len(ids), 4096)}
    assert len(rows) == len(want) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


def test_sharded_documents(spark, tables, texts):
    found = result(sharding.sharded_documents(spark, tables), {
        "doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint",
        "grown_shard": "int"})
    slots, of_text, total = defaultdict(list), defaultdict(set), Counter({s: 0 for s in range(8)})
    for doc_id, text in texts.items():
        size, crc, law, shard, slot, grown = found[doc_id]
        data = (text or "").encode()
        assert (size, crc, law, grown) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[shard].append(slot)
        of_text[text].add(shard)
        total[shard] += size
    assert found.keys() == texts.keys() and set(total) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in of_text.values())
    assert max(total.values()) - min(total.values()) < 0.01 * sum(total.values())


def test_ruled_documents(spark, tables, texts):
    found = result(quality_rules.ruled_documents(spark, tables), {
        "doc_id": "bigint", "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
        "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean"})
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        *counts, kept = found[doc_id]
        assert counts == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines)), len(repeated), failed], doc_id
        assert not (failed and kept)
    assert any(kept for *_, kept in found.values())


def test_duplicate_groups(spark, tables, texts):
    found = result(simhash.duplicate_groups(spark, tables),
                   {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"})
    codes = {}
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], dtype=np.uint64)
        codes[doc_id] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert {i: f for i, (f, _) in found.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    ids = sorted(codes)
    values = np.array([codes[i] for i in ids], dtype=np.uint64)
    smallest = np.arange(len(ids))
    for at, value in enumerate(values):
        near = np.unique(smallest[np.bitwise_count(values ^ value) <= 2])
        smallest[np.isin(smallest, near)] = min(near[0], smallest[at])
    assert {i: c for i, (_, c) in found.items()} == {i: ids[s] for i, s in zip(ids, smallest)}


def test_scored_documents(spark, tables, texts):
    found = result(quality_model.scored_documents(spark, tables),
                   {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"})
    assert found.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)


def test_nearest_embeddings(spark, tables):
    df = vector_search.nearest_embeddings(spark, tables)
    assert dict(df.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = {r.vec_id: np.floor(256 * np.array(r.embedding, dtype=float)).astype(int) for r in rows
             if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    want = set()
    for query, vector in whole.items():
        if query % 50 == 0:
            scores = sorted((-int(v @ vector), i) for i, v in whole.items() if i != query)
            want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = df.collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
