"""Token ids of whole texts with the ``tokenizers`` library, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Distinct words in a generation of a worker's memory, about 200 bytes each. Two generations are kept.
REMEMBERED_WORDS = 1 << 17

#: Words longer than so many bytes are encoded anew for every part of a batch.
LONGEST_REMEMBERED = 64

#: Characters split into words at a time.
CHARACTERS_AT_ONCE = 2_000_000

#: Letters up to this one are letters in every version of Unicode in use.
LAST_LATIN = "\u024f"


def vocabulary_file(name: str) -> str:
    """A file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def runs_up_to(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``most``; a larger item is a slice of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total + size > most and i > start:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def byte_characters() -> list[str]:
    """The character that stands for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _cut_table() -> np.ndarray:
    """For every two bytes (the first one times 256, plus the second) whether a word always ends between them."""
    kinds = np.full(256, "other", dtype="U7")
    kinds[[32, *range(9, 14)]] = "space"
    kinds[[*range(65, 91), *range(97, 123)]] = "letter"
    kinds[48:58] = "digit"
    kinds[28:32] = "unclear"  # separators that some libraries count as white space
    kinds[128:] = "unclear"
    before, after = kinds[:, None], kinds[None, :]
    solid = (before != "space") & ((before != "unclear") | (np.arange(256)[:, None] >= 128))
    ended = np.isin(before, ["letter", "digit"]) & (before != after) & (after != "unclear")
    return (((after == "space") & solid) | ended).reshape(-1)


def _wide_space_table() -> np.ndarray:
    """For every two bytes whether a white-space character outside ASCII may end with them."""
    table = np.zeros(1 << 16, dtype=bool)
    for character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[int.from_bytes(character.encode()[-2:])] = True
    return table


_SPELLING = dict(enumerate(byte_characters()))
_CUTS = _cut_table()
_WIDE_SPACES = _wide_space_table()


def word_ends(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, and its end, whether the text may be cut before it without changing its ids."""
    ends = np.ones(len(data) + 1, dtype=bool)
    pairs = data[:-1].astype("u2") << 8 | data[1:]
    ends[1:-1] = _CUTS[pairs]
    ends[2:-1] &= ~_WIDE_SPACES[pairs[:-1]]
    return ends


class WordEncoder:
    """Encodes texts with a byte-level BPE whose split pattern attaches one space to the word after it.

    With such a pattern a run of letters or of digits ends where another ASCII
    character follows, and white space never belongs to the word before it. A text
    cut at these places has the ids of its parts in a row, so each distinct part
    is encoded once. White space stays with what follows it, and other places are
    not cut. Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}  # words used again move on, so frequent ones are never lost

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        return [ids for part in runs_up_to([len(t) for t in texts], CHARACTERS_AT_ONCE) for ids in self._encode(texts[part])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        if not data:
            return [b""] * len(texts)
        bounds = np.cumsum([0, *map(len, encoded)])
        ends = word_ends(np.frombuffer(data, "u1"))
        ends[bounds] = True
        places = np.flatnonzero(ends)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._word_ids(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        _, offsets, joined = ids.buffers()
        cuts = np.frombuffer(offsets, "i8")[np.searchsorted(places, bounds)].tolist()
        joined = memoryview(joined)
        return [bytes(joined[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, which are remembered unless they are long."""
        if len(self.words) > REMEMBERED_WORDS:
            self.earlier, self.words = self.words, {}
        found = [self.words.get(w) or self.earlier.get(w) for w in words]
        found = [self._new_word_ids(w) if ids is None else ids for w, ids in zip(words, found)]
        self.words.update(zip(words, found))
        for word in words:
            if len(word) > LONGEST_REMEMBERED:
                del self.words[word]
        return found

    def _new_word_ids(self, word: bytes) -> bytes:
        """The ids of one word. The split pattern never divides letters, so the model takes them directly."""
        text = word.decode()
        space, letters = ("", text) if text.isalpha() else (text[:1], text[1:])
        if not letters.isalpha() or max(letters) > LAST_LATIN or space not in ("", " ", "\n"):
            return self._ids([text])[0]
        before, space = (self._ids([space])[0], "") if space == "\n" else (b"", space)  # only a space belongs to the letters
        spelling = (space + letters).encode().decode("latin-1").translate(_SPELLING)
        return before + array("I", [t.id for t in self.model.tokenize(spelling)]).tobytes()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer definition, kept from task to task."""
    return WordEncoder(definition)
