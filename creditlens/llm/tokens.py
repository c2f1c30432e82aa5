"""Token ids of whole texts, encoded a batch at a time inside a task."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 1_000_000
# New words that are encoded as one text.
JOINED_WORDS = 64

# Where byte-level BPE vocabularies of this kind split a text before merging.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts in Latin script, which is faster: its letters, numbers and white space.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_SPLIT_LATIN = re.compile(
    rf" ?[{_LETTERS}]+| ?[{_NUMBERS}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
# Anything but that script, general punctuation and currency signs.
_NOT_LATIN = re.compile(r"[^\x00-\u024f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")

def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def split_words(text: str | None) -> list[str]:
    """The parts of a text that are encoded each by itself."""
    text = text or ""
    latin = text.isascii() or not _NOT_LATIN.search(text)
    return (_SPLIT_LATIN if latin else _SPLIT).findall(text)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Merges never cross the word boundaries of the split pattern, so the ids of a
    text are those of its words in order. A text that holds a special token's
    string is encoded in one piece.

    About `cached_words` words and those of one batch are remembered. When the
    newer half is full, it takes the place of the older one, from which words
    that are met again come back.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Bytes of text that each id stands for.
        self.lengths = np.zeros(1 + max(self.tokenizer.get_vocab().values()), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.lengths[number] = len(token)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its packed ids.

        Words that begin with a space are encoded in rows, as a text is always split there.
        """
        led = [word for word in words if word[0] == " " and not word.isspace()]
        others = list(words.difference(led))
        rows = ["".join(led[i : i + JOINED_WORDS]) for i in range(0, len(led), JOINED_WORDS)]
        encoded = self.tokenizer.encode_batch_fast(rows, add_special_tokens=False)
        encoded += self.tokenizer.encode_batch_fast([others], is_pretokenized=True, add_special_tokens=False)
        ids = np.array([*chain.from_iterable(part.ids for part in encoded)], self.dtype)
        ordered = led + others
        word_ends = np.cumsum([len(word.encode()) for word in ordered])
        ends = ((np.searchsorted(np.cumsum(self.lengths[ids]), word_ends) + 1) * self.dtype.itemsize).tolist()
        packed = ids.tobytes()
        return zip(ordered, [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)], strict=True)

    def _learn(self, words: set[str]) -> None:
        """Make sure that `known` has all `words`."""
        if len(self.known) > self.cached_words // 2:
            self.older, self.known = self.known, {}
        new = words - self.known.keys()
        again = new & self.older.keys()
        self.known.update({word: self.older[word] for word in again})
        if new := new - again:
            self.known.update(self._encode_words(new))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as packed little-endian integers of `dtype`."""
        split = [split_words(text) for text in texts]
        self._learn(set().union(*split))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for i, text in enumerate(texts):
            if text and any(mark in text for mark in self.special):
                packed[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return packed


@lru_cache(maxsize=2)
def encoder(path: str, cached_words: int = CACHED_WORDS) -> TextEncoder:
    """The encoder of this Python worker for the tokenizer file at `path`."""
    return TextEncoder(path, cached_words)
