"""Token ids of whole texts, with the tokenizers library and a cache of words.

Most words of a corpus repeat, and a tokenizer that drops white space encodes
each word on its own. ``TextEncoder`` therefore keeps the ids of the words it
has seen and asks the library only for new ones.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import regex

# Words after which a cache drops those not used lately. Python workers live on from stage
# to stage with all their caches, so these are kept small.
# Longer words, such as lines of a text without spaces, seldom repeat and aren't kept.
CACHED_WORDS = 400_000
LONGEST_CACHED = 50

# Id that ends each document.
END_ID = 1

# Words of printable ASCII and Latin letters. Their characters are composed
# already and have belonged to the same classes in every Unicode version.
LAST_PLAIN = "ɏ"
PLAIN = re.compile(f"[!-~À-{LAST_PLAIN}]+")

# The normalizer for which words can be encoded one by one.
WORD_NORMALIZER = ["NFC", "Replace", "Lowercase"]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache(dict):
    """A dict that computes missing values and keeps those of short keys.

    When it is full, its words become the earlier ones, which are dropped when it is full
    again unless they were used since. So frequent words stay.
    """

    def __init__(self, compute: Callable[[str], bytes | int]):
        super().__init__()
        self.compute = compute
        self.earlier: dict[str, bytes | int] = {}

    def __missing__(self, key: str) -> bytes | int:
        value = self.earlier.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.earlier = self.copy()
                self.clear()
            self[key] = value
        return value


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others for the letters from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, no special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.split = self._word_pattern(spec)
        self.letters = _byte_letters()
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.runs = WordCache(self._run)
        self.words = WordCache(self._word)

    @staticmethod
    def _word_pattern(spec: dict) -> regex.Pattern | None:
        """The pattern of the runs inside a word, or None when this tokenizer
        doesn't treat words apart and whole texts must be encoded."""
        norm = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if norm != WORD_NORMALIZER or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        if steps[0]["behavior"] != "Removed" or not steps[0]["invert"] or steps[1]["use_regex"]:
            return None
        if any(t["content"].isalpha() for t in spec["added_tokens"]):
            return None
        return regex.compile(steps[0]["pattern"]["Regex"])

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4").tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of letters, of a digit or of signs in lower case, as they stand in a word."""
        if not run.isascii():
            run = "".join(map(self.letters.get, run.encode()))
        return array("I", [t.id for t in self.tokenizer.model.tokenize(run)]).tobytes()

    def _word(self, word: str) -> bytes:
        low = word.lower()
        if low.isalpha() and max(max(word), max(low)) <= LAST_PLAIN:
            return self._run(low) if word == low else self.words[low]
        if PLAIN.fullmatch(word) and PLAIN.fullmatch(low) and not any(a in word for a in self.added):
            # Letters are words too, so each word is kept once, whatever signs surround it.
            return b"".join([self.words[r] if r.isalpha() else self.runs[r] for r in self.split.findall(low)])
        return self._whole(word) if word else b""

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        if self.split is None:
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def document(self, text: str | None) -> np.ndarray:
        """The ids of a document (null: empty) with the id that ends it."""
        return np.append(np.frombuffer(self.encode(text or ""), dtype="<u4"), np.uint32(END_ID)).astype("<u4")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path)
