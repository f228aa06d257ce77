"""Cached per-word tokenization for `tokenizers` vocabularies with an end-of-word suffix."""

import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from faultmart.llm.texts import (
    build_byte_class_table,
    to_binary_array,
    flatten_bytes,
    factorize,
    lengths_to_offsets,
    split_words,
    to_numpy,
)

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 1_000
_LETTER, _MARK = 1, 2
_BYTE_CLASS = build_byte_class_table(
    string.ascii_letters.encode(), string.punctuation.encode()
)
_PROBE_TEXT = "It's 42 Words,\n or  e-mail... (NOT?)"


def _pre_tokenize(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space wherever punctuation follows a letter."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    classes = _BYTE_CLASS[data]
    boundaries = np.flatnonzero((classes[:-1] == _LETTER) & (classes[1:] == _MARK)) + 1
    spaced = np.insert(data, boundaries, ord(" "))
    return to_binary_array(spaced, offsets + np.searchsorted(boundaries, offsets)).view(
        pa.string()
    )


class WordTokenizer:
    """A caching tokenizer that returns the same ids as full-text encoding, at much lower cost.

    The underlying tokenizer must lowercase, drop whitespace and split letters from punctuation. A
    text's ids are then the concatenation of its words' ids, so each distinct word is encoded once.
    Each task caches the first words it sees, without eviction. Special tokens in the input are
    treated as plain text.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        words = split_words(_pre_tokenize(pa.array([_PROBE_TEXT]))).values.to_pylist()
        text_encoding, *word_encodings = tokenizer.encode_batch(
            [_PROBE_TEXT, *words], add_special_tokens=False
        )
        if (
            text_encoding.ids
            != [token_id for enc in word_encodings for token_id in enc.ids]
            or tokenizer.truncation
        ):
            raise ValueError(f"{path} doesn't encode words apart from each other")

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._library.model.end_of_word_suffix
        vocab = self._library.get_vocab()
        is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _remembered(self) -> dict[str, bytes]:
        return {}

    def _ask(self, words: list[str]) -> pa.BinaryArray:
        """Encode each word as packed token ids.

        If all words are alphabetic, a fast path splits the ids at end-of-word tokens.
        """
        if all(map(str.isalpha, words)):
            text = " ".join(words)
            [encoding] = self._library.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
            if len(end_offsets) == len(words):
                return to_binary_array(ids, np.insert(end_offsets, 0, 0))
        encoding = self._library.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoding.ids, "<u4"), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        words = split_words(_pre_tokenize(texts))
        uniques, codes = factorize(words.values)
        uniques = to_numpy(uniques).tolist()
        ids_by_word = dict(
            zip(uniques, map(self._remembered.get, uniques), strict=True)
        )
        cache_misses = sorted(
            (word for word, ids in ids_by_word.items() if ids is None), key=str.isalpha
        )
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL]
            encoded = dict(zip(batch, to_numpy(self._ask(batch)), strict=True))
            ids_by_word.update(encoded)
            if len(self._remembered) < _WORD_CACHE_SIZE:
                self._remembered.update(encoded)
        ids, offsets = flatten_bytes(
            pa.array(list(ids_by_word.values()), pa.binary()).take(codes)
        )
        return ids.view("<u4"), offsets[lengths_to_offsets(words.count())] // 4
