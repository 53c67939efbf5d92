"""Tokenization and token counting with a public byte-level BPE vocabulary."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from musterbook.errors import SetupError
from musterbook.llm.arrays import NOT_SPACE, factorize, hash_spans, offsets

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex applied before BPE merges. Matches the one used to train the vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE is quadratic in the length of an unbroken run, so longer runs are encoded in chunks of this many characters.
MAX_RUN_LENGTH = 4096

_CACHE_BITS = 21
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE, _UNSURE, _SOLID = 0, 1, 2
_BYTE_CLASSES = bytes(
    _UNSURE if byte in _WHITESPACE_LEAD_BYTES else _SOLID * is_non_space
    for byte, is_non_space in enumerate(NOT_SPACE)
)


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a tiktoken rank file, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SetupError("give the path of a vocabulary file, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


class Tokenizer:
    """Per-task tokenizer. Encodes word by word, since no token crosses the last whitespace before a word."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        self.cached_words = np.zeros(1 << _CACHE_BITS, np.uint64)
        self.cached_counts = np.zeros(1 << _CACHE_BITS, np.int32)

    def encode(self, text: bytes) -> list[int]:
        """Encode ``text`` as token ids."""
        data, word_offsets, _ = _pretokenize([text])
        return [
            token
            for start, end in zip(word_offsets, word_offsets[1:])
            for token in self._encode_word(data[start:end])
        ]

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Count the tokens in each text, encoding only words that miss the fixed-size cache."""
        data, word_offsets, text_bounds = _pretokenize(texts)
        hashes = hash_spans(data, word_offsets[:-1], np.diff(word_offsets))
        slots = (hashes >> np.uint64(64 - _CACHE_BITS)).view(np.int64)
        counts = self.cached_counts[slots]
        misses = np.flatnonzero(self.cached_words[slots] != hashes)
        codes, unique_indices = factorize(hashes[misses])
        unique_misses = misses[unique_indices]
        spans = zip(
            word_offsets[unique_misses].tolist(),
            word_offsets[unique_misses + 1].tolist(),
        )
        new_counts = [len(self._encode_word(data[start:end])) for start, end in spans]
        counts[misses] = np.array(new_counts, np.int32)[codes]
        (
            self.cached_words[slots[unique_misses]],
            self.cached_counts[slots[unique_misses]],
        ) = (hashes[unique_misses], new_counts)
        return np.diff(offsets(counts)[text_bounds])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.vocabulary.splitlines())
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        encode = self._encoding.encode_ordinary
        if len(text) <= MAX_RUN_LENGTH:
            return encode(text)
        chunks = (
            text[start : start + MAX_RUN_LENGTH]
            for start in range(0, len(text), MAX_RUN_LENGTH)
        )
        return [token for chunk in chunks for token in encode(chunk)]


def _pretokenize(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated, padded texts, their word offsets, and the indices of the offsets that delimit texts."""
    data = b"".join([*texts, b" " * 8])
    text_offsets = offsets([len(text) for text in texts])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] == _SOLID)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return data, word_offsets, np.searchsorted(word_offsets, text_offsets)
