"""Encoding whole documents with a tokenizer file, remembering the words already encoded."""

from __future__ import annotations

import functools
import itertools
import re
from typing import NamedTuple

import numpy as np

#: A word begins at every space that a non-space follows.  Byte-level tokenizers never form a token
#: across such a place, so words can be encoded one by one.
_WORD_START = re.compile(r"(?= \S)")


class Encoded(NamedTuple):
    """Tokens of several texts end to end: ids, how many each text has, and each token's characters
    in its text (``first`` to before ``end``)."""

    ids: np.ndarray
    n_tokens: np.ndarray
    first: np.ndarray
    end: np.ndarray


class _Numbering(dict):
    """Numbers words in the order in which they are first looked up, and lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class _Column:
    """A growing numpy array."""

    def __init__(self, dtype: type):
        self.data, self.size = np.zeros(1 << 12, dtype), 0

    def extend(self, values: np.ndarray) -> None:
        needed = self.size + len(values)
        if needed > len(self.data):
            self.data = np.concatenate([self.data[:self.size], np.zeros(needed, self.data.dtype)])
        self.data[self.size:needed] = values
        self.size = needed


class WordwiseEncoder:
    """Encodes texts as the tokenizer does, but each distinct word only once.

    For byte-level tokenizers.  ``max_words`` bounds the memory for remembered words between calls.
    """

    def __init__(self, tokenizer_path: str, max_words: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.max_words = max_words
        vocabulary = self.tokenizer.get_vocab()
        #: Byte-level tokens are written with one character per byte.
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.numbers = _Numbering()
        self.ids, self.first, self.end = _Column(np.int32), _Column(np.int32), _Column(np.int32)
        self.n_tokens, self.length, self.spaced = _Column(np.int32), _Column(np.int32), _Column(bool)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, up to 32 in one text where each is sure to begin a token."""
        joins = np.fromiter((len(w) > 1 and w[0] == " " and not w[1].isspace() for w in words), bool, len(words))
        alone = ~joins | ~np.roll(joins, 1) | (np.arange(len(words)) % 32 == 0)
        bounds = np.append(np.flatnonzero(alone), len(words)).tolist()
        encodings = self.tokenizer.encode_batch_fast(
            ["".join(words[a:b]) for a, b in zip(bounds, bounds[1:])], add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(e.ids for e in encodings), np.int32)
        length = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(length) - length
        # Tokens cover all bytes without a gap; count the characters that begin up to each byte.
        characters = np.cumsum((np.frombuffer("".join(words).encode(), np.uint8) & 0xC0) != 0x80)
        ends = np.cumsum(self.token_bytes[ids])
        first, end = characters[ends - self.token_bytes[ids]] - 1, characters[ends - 1]
        word = np.searchsorted(starts, first, "right") - 1
        self.ids.extend(ids)
        self.first.extend(first - starts[word])
        self.end.extend(end - starts[word])
        self.n_tokens.extend(np.bincount(word, minlength=len(words)))
        self.length.extend(length)

    def _forget(self) -> None:
        """Drop the words learned last, down to ``max_words``; frequent words come early and stay."""
        while len(self.numbers) > self.max_words:
            self.numbers.popitem()
        kept = self.n_tokens.data[:len(self.numbers)].sum()
        for column in (self.ids, self.first, self.end):
            column.size = int(kept)
        for column in (self.n_tokens, self.length, self.spaced):
            column.size = len(self.numbers)

    def encode(self, texts: list[str], spans: bool = True) -> Encoded:
        """Encode whole texts; without ``spans`` the tokens' characters are left out (empty arrays)."""
        if len(self.numbers) > self.max_words:
            self._forget()
        # Quick cut before every space; right unless a text holds a space before other white space.
        codes = [self._look_up([text] if "\0" in text else text.replace(" ", "\0 ").split("\0")) for text in texts]
        new = self.numbers.new
        self.spaced.extend(np.fromiter((w[:1] == " " and (len(w) == 1 or w[1].isspace()) for w in new), bool, len(new)))
        for k, code in enumerate(codes):
            if self.spaced.data[code].any():
                codes[k] = self._look_up(_WORD_START.split(texts[k]))
        if new:
            self.spaced.extend(np.zeros(len(self.numbers) - self.spaced.size, bool))
            self._learn(new)
            self.numbers.new = []
        return self._assemble(codes, spans)

    def _look_up(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def _assemble(self, codes: list[np.ndarray], spans: bool) -> Encoded:
        code = np.concatenate([np.zeros(0, np.int64), *codes])
        n = self.n_tokens.data[code].astype(np.int64)
        ends = np.cumsum(n)
        known = self.n_tokens.data[:self.n_tokens.size]
        begins = np.cumsum(known, dtype=np.int64) - known
        source = np.arange(n.sum()) + np.repeat(begins[code] - (ends - n), n)
        n_words = np.fromiter(map(len, codes), np.int64, len(codes))
        text_ends = np.cumsum(n_words)
        n_tokens = np.diff(np.append(0, ends)[np.append(0, text_ends)])
        if not spans:
            nothing = np.zeros(0, np.int64)
            return Encoded(self.ids.data[source], n_tokens, nothing, nothing)
        characters = np.append(0, np.cumsum(self.length.data[code], dtype=np.int64))
        offset = np.repeat(characters[:-1] - np.repeat(characters[text_ends - n_words], n_words), n)
        return Encoded(self.ids.data[source], n_tokens, self.first.data[source] + offset,
                       self.end.data[source] + offset)


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> WordwiseEncoder:
    """The encoder of this process, kept while Spark reuses its Python worker."""
    return WordwiseEncoder(tokenizer_path)
