"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from chattally.llm.arrays import from_binary, mix64, to_binary

_GAP, _WORD, _MARK = range(3)


def _build_byte_classes(punctuation: str) -> bytes:
    char_classes = dict.fromkeys(string.whitespace, _GAP) | dict.fromkeys(
        punctuation, _MARK
    )
    return bytes(char_classes.get(chr(byte), _WORD) for byte in range(256))


_BYTE_CLASSES = {
    False: _build_byte_classes(""),
    True: _build_byte_classes(string.punctuation),
}


def index_words(
    texts: pa.Array, split_marks: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and per-text word offsets.

    Texts are split on ASCII whitespace, and only ``A-Z`` is lowercased. With ``split_marks``, each
    run of ASCII punctuation is treated as a separate word.
    """
    data, text_offsets = from_binary(pc.ascii_lower(texts), np.uint8)
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES[split_marks]), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _GAP
    words = to_binary(data, boundaries).filter(is_word).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        hashes,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_word], text_offsets),
    )


def hash_words(
    texts: pa.Array, split_marks: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return every word's hash and per-text word offsets, tokenizing as in :func:`index_words`."""
    hashes, indices, offsets = index_words(texts, split_marks)
    return hashes[indices], offsets


def hash_trailing_ngrams(
    word_hashes: np.ndarray, positions: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram ending at each word, using fewer than ``n`` words at the start of a text.

    ``positions`` holds each word's zero-based index within its text.
    """
    ngram_hashes = word_hashes
    is_first_word = positions == 0
    for _ in range(n - 1):
        prefix_hashes = mix64(np.roll(ngram_hashes, 1))
        prefix_hashes[is_first_word] = 0
        ngram_hashes = prefix_hashes + word_hashes
    return ngram_hashes
