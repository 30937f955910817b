"""Encodes and decodes texts by the pieces of a SentencePiece model.

The model is compiled into a weighted transducer from characters to ids. Its
normaliser writes spaces as "▁" and puts one in front; what else a model's own
normaliser changes is changed first. Each piece is an arc over its characters; a
character without a piece is written as its bytes. The encoding is the shortest
path in the tropical semiring, where costs add up. In a unigram model, an arc costs
what its piece's score lacks. In a BPE model, each arc costs 1, and may follow
another only if merging pairs, best pieces first, would leave the two side by side:
then only one path is left. Decoding runs the transducer backwards.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetally.llm import common
from venuetally.llm.tokens import LONGEST_CACHED, tokenizer_file

SPACE = "▁"

# Words, with the spaces before them, are encoded one by one.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Characters that normalisers of their own change, most of them at least.
PROBE = "ﬁÅＡ①  x"

# Model types, and how much less than the worst piece an unknown character scores.
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10

CACHED_WORDS = 1_000_000


class PieceTransducer:
    """The transducer of one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = SentencePieceProcessor(model_file=path)
        settings = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        kind = settings.trainer_spec.model_type
        if kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be compiled")
        if any(p.type == p.USER_DEFINED for p in settings.pieces):
            raise ValueError("models with pieces defined by users can't be compiled")
        keeps_all = (not settings.normalizer_spec.precompiled_charsmap
                     and model.normalize(PROBE) == SPACE + PROBE.replace(" ", SPACE))
        self.normalize = (lambda text: SPACE + text.replace(" ", SPACE)) if keeps_all else model.normalize
        self.path = self._cheapest if kind == UNIGRAM else self._merged
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("only models whose pieces begin with their spaces can be compiled")
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("only models with a piece for each byte can be compiled")
        # Length of the longest piece that begins with the same three characters.
        self.longest: dict[str, int] = {}
        for piece in sorted(self.ids, key=len):
            self.longest[piece[:3]] = len(piece)
        self.output = [b""] * len(size)
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.output[i] = bytes([byte])
        self.merges = functools.lru_cache(maxsize=CACHED_WORDS)(self._merges)
        self.may_follow = functools.lru_cache(maxsize=CACHED_WORDS)(self._may_follow)
        self.words: dict[str, bytes] = {}

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that make up a piece, in order: the score of each, and the
        parts at both ends of the piece before it. None if merging stops early."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            steps.append((score, parts[0], parts[-1]))
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return [*steps, (-np.inf, piece, piece)]

    def _may_follow(self, one: str, other: str) -> bool:
        """Whether merging ends with these two pieces side by side.

        Both are merged at once, best score first and leftmost among equals. They
        stay apart unless the parts that meet between them merge before that ends.
        """
        before, after = self.merges(one), self.merges(other)
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            (left, _, end), (right, start, _) = before[i], after[j]
            across = self.scores.get(end + start, -np.inf)
            if across > left and across >= right:
                return False
            if left == right == -np.inf:
                return True
            if left >= right:
                i += 1
            else:
                j += 1

    def _longest_arc(self, word: str, at: int) -> int:
        """The most characters that a piece can have at this place of the word."""
        return min(self.longest.get(word[at:at + 3], 2), len(word) - at)

    def _cheapest(self, word: str) -> list[str]:
        """The pieces with the highest sum of scores, found place by place; of equal
        sums, that whose last piece is longest."""
        best = [(0.0, 0)] + [(-np.inf, 0)] * len(word)
        for at in range(len(word)):
            for end in range(at + 1, at + max(1, self._longest_arc(word, at)) + 1):
                piece = word[at:end]
                score = self.scores.get(piece, self.unknown if end == at + 1 else -np.inf)
                if best[at][0] + score > best[end][0]:
                    best[end] = (best[at][0] + score, at)
        path, end = [], len(word)
        while end:
            at = best[end][1]
            path.append(word[at:end])
            end = at
        return path[::-1]

    def _merged(self, word: str) -> list[str]:
        """The pieces on the only path that merging leaves.

        Long arcs, which cost less for each character, are tried first, and a
        path that can't go on is taken back arc by arc. No place is reached by
        two paths, so the first path to the end is the shortest, found after
        trying each place once at most.
        """
        path: list[str] = []
        at, size = 0, self._longest_arc(word, 0)
        while at < len(word):
            while size:
                piece = word[at:at + size]
                if (piece in self.ids or size == 1) and (not path or self.may_follow(path[-1], piece)):
                    break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size = self._longest_arc(word, at)
            else:
                at -= len(path[-1])
                size = len(path.pop()) - 1
        return path

    def _word(self, word: str) -> bytes:
        """Ids on the shortest path through one word."""
        ids = array("I")
        for piece in self.path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, little-endian unsigned 32-bit; null is empty."""
        if not text:
            return b""
        found = []
        for word in WORDS.findall(self.normalize(text)):
            ids = self.words.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= LONGEST_CACHED:
                    if len(self.words) >= CACHED_WORDS:
                        self.words.clear()
                    self.words[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        raw = b"".join(map(self.output.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    """The transducer of a model file, compiled once in each Python worker."""
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model: str, name: str = "ids") -> DataFrame:
    """Add column ``name`` with the ids of ``text``: 4 bytes each, little-endian.

    Null and empty texts have no ids. All columns stay, but for one that is named
    like the new one, which is replaced.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(transducer(model).encode)

    return docs.withColumn(name, encode("text"))


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """Add column ``name`` with the text of the ids in column ``ids``; "▁" comes back as a space."""
    @F.pandas_udf("string")
    def decode(found: pd.Series) -> pd.Series:
        return found.map(transducer(model).decode, na_action="ignore")

    return encoded.withColumn(name, decode(ids))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document, and whether decoding them gives its text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = common.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    back = decode_pieces(encode_pieces(docs, model), model, name="decoded")
    return back.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_pieces"),
                       F.crc32("ids").alias("ids_crc32"),
                       (F.col("decoded") == common.text_or_empty()).alias("same_text"))
