"""Byte-level BPE that looks up single-token pre-tokens and applies merges only to the rest."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chattally.llm.arrays import sizes_to_offsets, from_binary, to_binary
from chattally.llm.merges import Merges

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

_UNSEEN, _SPACE, _LETTER, _DIGIT, _SYMBOL = range(5)
_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
# Suffixes that form a pre-token together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Vectorized merging is quadratic in length, so longer pre-tokens fall back to the library.
_BULK_BYTES = 40


class ByteBpe:
    """A vectorized byte-level BPE tokenizer whose ids match the ``tokenizers`` library.

    On load, each vocabulary string is encoded in isolation. Those that yield a single token form
    ``whole_tokens``: merges never cross pre-token boundaries, so a matching pre-token always
    encodes to that token. The remaining pre-tokens are deduplicated per batch and then merged.

    No special tokens are added, but a special token's string in a text is encoded as that token.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._specials = _special_token_pattern(config)
        self._merges = Merges(config["model"])
        self._classes = np.zeros(0x110000, np.uint8)
        self.vocabulary_size = max(self._library.get_vocab().values()) + 1
        # Token strings indexed by id; null where the string does not round-trip to that id.
        self.whole_tokens = pa.array(
            map(self._if_whole, range(self.vocabulary_size)), pa.binary()
        )

    def __getstate__(self) -> dict:
        """Pickle the verified lookup table; executors reload the library tokenizer lazily."""
        return {name: value for name, value in vars(self).items() if name != "_library"}

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a tokenizer's JSON file, by default :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and how many of those tokens are whole pre-tokens."""
        encodings, indices, offsets = self._encode_distinct(texts)
        sizes = (pc.binary_length(encodings).to_numpy() // TOKEN_DTYPE.itemsize)[
            indices
        ]
        return np.diff(sizes_to_offsets(sizes)[offsets]), np.diff(
            sizes_to_offsets(sizes == 1)[offsets]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        encodings, indices, offsets = self._encode_distinct(texts)
        ids, id_offsets = from_binary(encodings.take(indices), np.uint32)
        offsets = id_offsets[offsets]
        ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_DTYPE, copy=False)
        return ids, offsets + np.arange(len(offsets))

    def _if_whole(self, token_id: int) -> bytes | None:
        string = self._library.decode([token_id], skip_special_tokens=False)
        return string.encode() if self._library_ids(string) == [token_id] else None

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return distinct pre-token encodings, each pre-token's index, and per-text offsets."""
        pre_tokens, offsets = self._split(texts)
        pre_tokens = pre_tokens.dictionary_encode()
        strings = pre_tokens.dictionary
        token_ids = pc.index_in(strings, self.whole_tokens).fill_null(-1).to_numpy()
        hits = np.flatnonzero(token_ids >= 0)
        misses = np.flatnonzero(token_ids < 0)
        is_long = pc.binary_length(strings).to_numpy()[misses] > _BULK_BYTES
        short, long = misses[~is_long], misses[is_long]
        fallback = (
            self._library_ids(string.decode())
            for string in strings.take(long).to_pylist()
        )
        encodings = [
            to_binary(token_ids[hits], np.arange(len(hits) + 1)),
            self._merges.apply(strings.take(short)),
            pa.array(
                (np.array(ids, np.int32).tobytes() for ids in fallback), pa.binary()
            ),
        ]
        positions = np.concatenate([hits, short, long]).argsort(kind="stable")
        return (
            pa.concat_arrays(encodings),
            positions[pre_tokens.indices.to_numpy()],
            offsets,
        )

    def _library_ids(self, string: str) -> list[int]:
        return self._library.encode(string, add_special_tokens=False).ids

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 pre-tokens of all texts, and per-text offsets."""
        data, text_offsets = from_binary(texts, np.uint8)
        raw = data.tobytes()
        codepoints = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        special_spans = np.searchsorted(
            char_offsets, self._special_spans(raw, text_offsets)
        )
        boundaries = np.zeros(len(char_offsets), bool)
        boundaries[np.searchsorted(char_offsets, text_offsets)] = boundaries[
            special_spans
        ] = True
        starts = _pre_token_starts(codepoints, self._classify(codepoints), boundaries)
        for start, end in special_spans:
            starts[start + 1 : end] = False
        split_offsets = char_offsets[np.flatnonzero(starts)]
        return to_binary(data, split_offsets), np.searchsorted(
            split_offsets, text_offsets
        )

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        ranges = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        spans = [
            match.span()
            for span in ranges
            for match in self._specials.finditer(raw, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify characters using the library's own Unicode tables, cached per code point."""
        classes = self._classes.take(codepoints)
        if classes.all():
            return classes
        split = self._library.pre_tokenizer.pre_tokenize_str
        for cp in np.unique(codepoints[classes == _UNSEEN]):
            matches = (
                kind
                for kind, c in _CLASS_EXAMPLES.items()
                if len(split(c + chr(cp))) == 1
            )
            self._classes[cp] = next(matches, _SPACE)
        return self._classes.take(codepoints)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _special_token_pattern(config: dict) -> re.Pattern:
    """Validate that the tokenizer is plain byte-level BPE and return its special-token regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    if (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    longest_first = sorted(
        (token["content"].encode() for token in added), key=len, reverse=True
    )
    return re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")


def _pre_token_starts(
    codepoints: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Mark where byte-level split pattern matches start; matches never cross ``boundaries``.

    A pre-token is a run of one character class. The last whitespace character before a word is
    split off, and attaches to the word if it is a plain space. An apostrophe that starts a
    pre-token is grouped with a following contraction suffix.
    """
    starts = boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    is_space = classes == _SPACE
    before_word = is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1]
    starts[:-2] |= before_word
    starts[1:-1] &= ~(before_word & (codepoints[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((codepoints == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts
