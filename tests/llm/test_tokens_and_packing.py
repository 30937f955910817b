import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from venuetally.llm import packing, piece_transducer, sharding, token_records, tokens
from venuetally.llm.tokens import TextEncoder, encoder, tokenizer_file

PARTS = ["a", "B", "the", "thing", "é", "é", " ", "  ", "\n", "'s", "ß", "İ", "Σ", "<|endoftext|>", "\x1c", "\x85", "日本",
         "12", "***", "😀", "\x00", "²", "▁", "<0x41>", "ing"]
texts = st.lists(st.sampled_from(PARTS), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_cached_words_give_the_ids_of_the_whole_text(text):
    encode = encoder(tokenizer_file())
    ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode.encode(text), dtype="<u4").tolist() == ids


@settings(max_examples=300, deadline=None)
@given(texts)
def test_shortest_path_gives_the_pieces_of_the_library(text):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    ours, theirs = piece_transducer.transducer(path), SentencePieceProcessor(model_file=path)
    ids = theirs.encode(text)
    assert np.frombuffer(ours.encode(text), dtype="<u4").tolist() == ids
    assert ours.decode(ours.encode(text)) == theirs.decode(ids)


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_pieces_of_other_models(tmp_dir, kind, rule):
    from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(400)]
    lines = [" ".join(rng.choices(words, k=12)) for _ in range(600)]
    SentencePieceTrainer.train(sentence_iterator=iter(lines), model_prefix=f"{tmp_dir}/m", vocab_size=600, model_type=kind,
                               byte_fallback=True, normalization_rule_name=rule, minloglevel=2,
                               remove_extra_whitespaces=rule != "identity")
    ours, theirs = piece_transducer.PieceTransducer(f"{tmp_dir}/m.model"), SentencePieceProcessor(model_file=f"{tmp_dir}/m.model")
    for text in lines + ["", "  two  spaces ", "ﬁne Ａ① é😀 stone", *("".join(rng.choices("abstone ", k=40)) for _ in range(300))]:
        ids, want = np.frombuffer(ours.encode(text), dtype="<u4").tolist(), theirs.encode(text)
        assert ours.decode(ours.encode(text)) == theirs.decode(want)
        # Of unigram paths with equal sums, the library takes one by rounding.
        cost = lambda found: sum(map(theirs.get_score, found))
        assert ids == want or kind == "unigram" and cost(ids) == pytest.approx(cost(want), abs=1e-4), text


def documents(spark):
    rows = [(4, "b " * 9000), (1, "one text"), (2, None), (3, ""), (9, "one text"), (7, "x" * 5000)]
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int"), dict(rows)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs, rows = documents(spark)
    placed = packing.pack_documents(docs, tokenizer_file()).collect()
    encode = encoder(tokenizer_file()).document
    for doc_id, text in rows.items():
        ids, at = encode(text), 0
        for i, p in enumerate(sorted((p for p in placed if p.doc_id == doc_id), key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (i, at, zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 100, 4096])
def test_plans_place_each_piece_once_in_few_sequences(capacity):
    rng = random.Random(capacity)
    histogram = Counter(min(capacity, 1 + int(rng.expovariate(8 / capacity))) for _ in range(3000))
    plan = packing.packing_plan(histogram, capacity)
    sequences = defaultdict(list)
    for length, part in plan.groupby("length"):
        firsts = part["first"].tolist()
        assert firsts[0] == 0
        for first, end, sequence, offset in zip(firsts, [*firsts[1:], histogram[length]], part["sequence_id"], part["offset"]):
            for i in range(end - first):
                sequences[sequence + i].append((offset, length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(map(len, sequences.values())) == sum(histogram.values())
    assert len(sequences) <= 1.03 * sum(n * c for n, c in histogram.items()) / capacity + 1


def test_records_come_back_in_any_order(spark, tmp_dir):
    docs, rows = documents(spark)
    folder = f"{tmp_dir}/records"
    token_records.write_records(docs, folder, tokenizer_file())
    index = token_records.read_index(spark, folder)
    found = {r.doc_id: r for r in token_records.read_records(index, folder).collect()}
    encode, start = encoder(tokenizer_file()).document, 0
    for doc_id in sorted(rows):
        ids = encode(rows[doc_id])
        assert (found[doc_id].start, bytes(found[doc_id].ids)) == (start, ids.tobytes())
        start += len(ids)
    one = token_records.read_records(index.filter("doc_id = 7"), folder).collect()
    assert [r.doc_id for r in one] == [7]


def test_damaged_records_are_noticed():
    record = token_records.frame(b"some data")
    assert token_records.unframe(record) == b"some data"
    for at in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    rows = [(i, "copy" if i % 3 == 0 else "é" * rng.randint(0, 300)) for i in range(3000)] + [(3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dealt = sharding.shard_documents(docs).collect()
    sizes, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in dealt:
        text = dict(rows)[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[text].add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [100, sharding.GROUPS_AT_ONCE])
def test_small_shards_are_filled_in_tasks(spark, monkeypatch, at_once):
    placed_here = []
    best_fit = sharding.best_fit
    monkeypatch.setattr(sharding, "GROUPS_AT_ONCE", at_once)
    rng = random.Random(4)
    rows = [(i, "copy" if i % 3 == 0 else f"{i} " + "x" * rng.randint(0, 300)) for i in range(3000)] + [(3000, "y" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(sharding, "best_fit", lambda sizes, *a: placed_here.append(len(sizes)) or best_fit(sizes, *a))
    dealt = sharding.shard_documents(docs, None, 6000).collect()
    assert sum(placed_here) <= 21  # one for each task at most; the others are placed by the tasks
    sizes, of_text = Counter(), defaultdict(set)
    for r in dealt:
        sizes[r.shard] += r.size
        of_text[dict(rows[r.doc_id:r.doc_id + 1])[r.doc_id]].add(r.shard)
    assert len(dealt) == len(rows) and all(len(s) == 1 for s in of_text.values())
    assert sorted(sizes) == list(range(len(sizes))) and [s for s in sizes.values() if s > 6000] == [9001]
    assert len(sizes) <= 1.1 * sum(sizes.values()) / 6000 + 1


def test_best_fit_takes_the_tightest_shard():
    sizes = sorted((random.Random(5).randint(1, 90) for _ in range(4000)), reverse=True)
    room, want = [], []
    for size in sizes:
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        at = min(fits)[1] if fits else len(room)
        room[at:at + 1] = [(room[at] if fits else 100) - size]
        want.append(at)
    assert sharding.best_fit(sizes, 100) == want


def test_lines_without_spaces_are_not_cached():
    encode = TextEncoder(tokenizer_file())
    line = "这是一个没有空格的句子" * 200
    assert encode.encode(f"short {line} words") == b"".join(map(encode.encode, ("short", line, "words")))
    assert set(encode.words) == {"short", "words"}


def test_word_cache_is_bounded_and_keeps_frequent_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 10)
    computed = Counter()
    cache = tokens.WordCache(lambda word: computed.update([word]) or len(word))
    for i in range(200):
        assert cache["often"] == 5 and cache[f"once {i}"] == len(f"once {i}")
        assert cache["long" * 50] == 200
        assert len(cache) <= 10 and len(cache.earlier) <= 10
    assert computed["often"] == 1 and "long" * 50 not in cache


def test_a_word_is_kept_once_whatever_surrounds_it():
    encode = TextEncoder(tokenizer_file())
    encode.encode("Harbour (harbour) harbour, HARBOUR")
    assert "harbour" in encode.words and "harbour" not in encode.runs
