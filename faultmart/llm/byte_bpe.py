"""Byte-level BPE encoding and decoding with a given ranked vocabulary.

Token ids are packed into byte strings of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map.
"""

import base64
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.llm.merge_trees import NO_TOKEN, merge_batch, merge_piece
from faultmart.llm.texts import (
    to_binary_array,
    flatten_bytes,
    factorize,
    lengths_to_offsets,
    batched_udf,
    sanitize_text,
)

# The GPT-2 pre-tokenization pattern; splits text into pieces that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Below this many pieces of one size, NumPy's per-call overhead outweighs the vectorization gain.
_FEW_PIECES = 24


class Vocabulary:
    """BPE tokens in rank order, with their pre-tokenization pattern."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(tokens) >= NO_TOKEN or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs every single byte and under {NO_TOKEN} tokens"
            )
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pattern = pattern
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._pair_ranks = np.array([*(rank for _, rank in merges), NO_TOKEN])

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local file with a base64 token and rank per line; ranks are contiguous from 0."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return dict(
            zip(self._pairs.tolist(), self._pair_ranks[:-1].tolist(), strict=True)
        )

    def _rank_of(self, pairs: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pair_index.get_indexer(pairs)]

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids. Duplicate pieces are encoded only once."""
        pretokenize = regex.compile(self._pattern).findall
        matches = [pretokenize(text) for text in texts.to_pylist()]
        distinct, codes = factorize(
            pa.array(list(chain.from_iterable(matches)), pa.string())
        )
        ids, offsets = flatten_bytes(
            self._encode_pieces(distinct.cast(pa.binary())).take(codes)
        )
        return to_binary_array(
            ids, offsets[lengths_to_offsets([len(pieces) for pieces in matches])]
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        is_token = vocab_ids != NO_TOKEN
        ids = np.where(np.repeat(is_token, lengths), NO_TOKEN, self._byte_ids[data])
        ids[starts[is_token]] = vocab_ids[is_token]

        tree_sizes = np.where(
            is_token | (lengths == 0), 0, 1 << np.frexp(lengths - 1)[1]
        )
        for size in np.unique(tree_sizes[tree_sizes > 0]):
            piece_idx = np.flatnonzero(tree_sizes == size)
            if len(piece_idx) < _FEW_PIECES:
                for start, end in zip(
                    offsets[piece_idx], offsets[piece_idx + 1], strict=True
                ):
                    merged = merge_piece(ids[start:end].tolist(), self._ranks_by_pair)
                    ids[start:end] = merged + [NO_TOKEN] * (end - start - len(merged))
            else:
                in_bounds = np.arange(size) < lengths[piece_idx, None]
                positions = (starts[piece_idx, None] + np.arange(size))[in_bounds]
                padded_ids = np.full(in_bounds.shape, NO_TOKEN)
                padded_ids[in_bounds] = ids[positions]
                ids[positions] = merge_batch(padded_ids, self._rank_of)[in_bounds]
        is_valid = ids != NO_TOKEN
        return to_binary_array(
            ids[is_valid].astype("<u4"), lengths_to_offsets(is_valid)[offsets]
        )

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        """Decode each sequence of packed token ids to bytes."""
        ids, offsets = flatten_bytes(packed_ids)
        data, token_offsets = flatten_bytes(self._tokens.take(ids.view("<u4")))
        return to_binary_array(data, token_offsets[offsets // 4])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text, adding packed `ids` and their count `n_tokens` without a shuffle.

    No special tokens are added, and null text yields no ids. Rows are encoded independently,
    regardless of their id. Existing columns with these names are replaced; all others are kept.
    """
    ids = batched_udf(vocabulary.encode, "binary")(sanitize_text())
    return docs.withColumn("ids", ids).withColumn(
        "n_tokens", F.expr("octet_length(ids) DIV 4")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from `ids`; empty if `ids` is null.

    The output is binary because a token sequence may end mid-character. Unknown ids raise an error.
    """
    ids = F.coalesce("ids", F.lit(b""))
    return encoded.withColumn("decoded", batched_udf(vocabulary.decode, "binary")(ids))
