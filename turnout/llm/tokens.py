"""Token ids of whole texts, from the public ``tokenizers`` library.

The tokenizer is opened once per Python worker from a path that every node can
read. A tokenizer whose rules break texts at white space (and drop it) gives each
word the same ids wherever the word stands, so its words are encoded once and
remembered; any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is encoded at once: the more, the fewer words come again in the next part.
ENCODED_BYTES = 16 << 20
#: Split pattern of tokenizers whose words are independent of each other.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words made of these characters only are their own normal form once in lower case.
_PLAIN = re.compile(r"[!-~ß-öø-ɏ]+")
#: Punctuation that often follows a word and never belongs to it.
_MARKS = ".,;:!?"
#: The same pattern for such words.
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ɏ]+|[0-9]|[^a-zß-öø-ɏ0-9]+")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Ids of UTF-8 texts as little-endian unsigned 32-bit integers, by the library alone."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.vocab_size = tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a string column in one array, and where each text ends in it; null texts are empty."""
        encoded = [self.encode(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
        return np.frombuffer(b"".join(encoded), "<u4"), np.cumsum([len(ids) // 4 for ids in encoded], dtype=np.int64)


class WordEncoder(TextEncoder):
    """The same ids for tokenizers with independent words; remembers words in about ``limit`` bytes."""

    def __init__(self, tokenizer, limit: int = 32 << 20):
        super().__init__(tokenizer)
        self._words = _Words(tokenizer, limit)

    def encode(self, text: bytes) -> bytes:
        # Lower case is applied before the look-up where it cannot change the result:
        # special strings are case-sensitive, and a combining mark (lead bytes CC, CD)
        # may compose with only one case of its letter.
        if b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
            text = text.lower()
        self._words.trim()
        return b"".join(map(self._words.__getitem__, text.split()))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Each different word is encoded once for the whole column. Most are letters with a
        # mark or none behind them, and the marks are put aside to leave fewer words.
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = words.values.dictionary_encode()
        stems = pc.ascii_rtrim(found.dictionary, _MARKS)
        simple = pc.ascii_is_alpha(stems)
        stems = pc.if_else(simple, pc.ascii_lower(stems), found.dictionary).dictionary_encode()
        marks = pc.if_else(simple, pc.ascii_ltrim(found.dictionary, string.ascii_letters), "").dictionary_encode()
        self._words.trim()
        parts = [self._words.encode_new(w) for w in stems.dictionary.cast(pa.binary()).to_pylist()]
        parts += [self._words[w] for w in marks.dictionary.cast(pa.binary()).to_pylist()]
        pairs = np.stack([stems.indices.to_numpy(), marks.indices.to_numpy() + len(stems.dictionary)], axis=1)
        part_ends = np.cumsum([len(ids) // 4 for ids in parts], dtype=np.int64)
        ids, ends = _gather(np.frombuffer(b"".join(parts), "<u4"), part_ends, pairs.reshape(-1))
        ids, ends = _gather(ids, ends[1::2], found.indices.to_numpy())
        return ids, np.append(0, ends)[words.offsets.to_numpy()[1:]]


def _gather(ids: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` runs of ``ids`` one after another, and where each ends; ``ends`` has the ends of the given runs."""
    sizes = np.diff(ends, prepend=0)[chosen]
    after = np.cumsum(sizes)
    return ids[np.repeat(ends[chosen] - after, sizes) + np.arange(sizes.sum())], after


class _Words(dict):
    def __init__(self, tokenizer, limit: int):
        super().__init__()
        self._tokenizer, self._model, self._limit = tokenizer, tokenizer.model, limit
        self._letters = _byte_letters()
        self._bytes = 0

    def trim(self) -> None:
        if self._bytes > self._limit:
            self.clear()
            self._bytes = 0

    def encode_new(self, word: bytes) -> bytes:
        """The ids of a word that is not worth remembering."""
        if word.isalpha():
            return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(word.lower().decode())])
        return self[word]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        lower = text.lower()
        if "<|" in text or not _PLAIN.fullmatch(lower):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            value = np.array(ids, dtype="<u4").tobytes()
        else:
            pieces = _PIECES.findall(lower)
            if len(pieces) > 1:
                value = b"".join([self[p.encode()] for p in pieces])
            else:
                raw = lower if lower.isascii() else "".join(map(self._letters.__getitem__, lower.encode()))
                value = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(raw)])
        self[word] = value
        self._bytes += len(word) + len(value) + 180  # two objects and their place in the dictionary
        return value


@lru_cache(maxsize=4)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    kinds = [x["type"] for x in (rules.get("normalizer") or {}).get("normalizers", [])]
    split = steps[0].get("pattern", {}).get("Regex")
    if split == WORD_PATTERN and steps[0].get("behavior") == "Removed" and kinds == ["NFC", "Replace", "Lowercase"]:
        return WordEncoder(tokenizer)
    return TextEncoder(tokenizer)
