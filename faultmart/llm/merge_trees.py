"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Leaf p stores `rank * size + p` for the token pair starting at byte p, and each internal node stores
the minimum of its children. The root therefore gives the lowest rank, with ties broken by leftmost
position. A merge updates three leaves: those of the merged token, the removed right token and the
preceding active token. Each update propagates to the root, so a piece of n bytes takes O(n log n).

A token's id equals its rank. `merge_piece` and `merge_batch` implement the same algorithm; the
latter is vectorized over thousands of short pieces.
"""

from collections.abc import Callable

import numpy as np

# Sentinel for a missing token or the rank of an unmergeable pair; greater than every valid id.
NO_TOKEN = 1 << 24


def merge_piece(tokens: list[int], ranks: dict[int, int]) -> list[int]:
    """Merge the single-byte tokens of one piece. `ranks` maps `left << 32 | right` to a rank."""
    n_tokens = len(tokens)
    size = 1 << (n_tokens - 1).bit_length()
    tokens = [*tokens, NO_TOKEN]
    prev_index = list(range(-1, n_tokens))
    next_index = list(range(1, n_tokens + 2))

    def leaf_value(position: int) -> int:
        return (
            ranks.get(tokens[position] << 32 | tokens[next_index[position]], NO_TOKEN)
            * size
            + position
        )

    def update(position: int) -> None:
        node = size + position
        value = leaf_value(position)
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node >>= 1

    tree = [NO_TOKEN * size] * (2 * size)
    tree[size : size + n_tokens] = map(leaf_value, range(n_tokens))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < NO_TOKEN * size:
        rank, position = divmod(tree[1], size)
        right = next_index[position]
        tokens[position], tokens[right] = rank, NO_TOKEN
        next_index[position] = next_index[right]
        prev_index[next_index[position]] = position
        update(right)
        update(position)
        if position:
            update(prev_index[position])
    return [token for token in tokens if token != NO_TOKEN]


def merge_batch(
    pieces: np.ndarray, lookup_ranks: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Merge each row of single-byte tokens, padded with `NO_TOKEN` to a power-of-two length.

    Each row has its own tree, and each iteration applies one merge to every unfinished row.
    `lookup_ranks` maps pairs `left << 32 | right` to ranks. Removed tokens become `NO_TOKEN`.
    """
    n_pieces, size = pieces.shape
    padded = np.pad(pieces, ((0, 0), (0, 1)), constant_values=NO_TOKEN)
    trees = np.empty((n_pieces, 2 * size), np.int64)
    pairs = (padded[:, :-1] << 32 | padded[:, 1:]).ravel()
    trees[:, size:] = lookup_ranks(pairs).reshape(n_pieces, size) * size + np.arange(
        size
    )
    for level in reversed(range(size.bit_length() - 1)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    tokens, nodes = padded.ravel(), trees.ravel()
    prev_index = np.arange(len(tokens)) - 1
    next_index = np.arange(len(tokens)) + 1

    def update(rows: np.ndarray, indices: np.ndarray, ranks: np.ndarray | int) -> None:
        tree_offset = rows * (2 * size)
        position = indices - rows * (size + 1)
        node = size + position
        value = ranks * size + position
        for _ in range(size.bit_length() - 1):
            node_index = tree_offset + node
            nodes[node_index] = value
            np.minimum(value, nodes[node_index ^ 1], out=value)
            node >>= 1
        nodes[tree_offset + 1] = value

    def rank_at(indices: np.ndarray) -> np.ndarray:
        return lookup_ranks(tokens[indices] << 32 | tokens[next_index[indices]])

    rows = np.arange(n_pieces)
    while len(rows := rows[trees[rows, 1] < NO_TOKEN * size]):
        rank, position = np.divmod(trees[rows, 1], size)
        indices = rows * (size + 1) + position
        right = next_index[indices]
        tokens[indices], tokens[right] = rank, NO_TOKEN
        next_index[indices] = next_index[right]
        prev_index[next_index[indices]] = indices
        update(rows, right, NO_TOKEN)
        update(rows, indices, rank_at(indices))
        previous = prev_index[indices[position > 0]]
        update(rows[position > 0], previous, rank_at(previous))
    return padded[:, :-1]
