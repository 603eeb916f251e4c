"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
holds the minimum of its children, so the root identifies the leftmost lowest-rank pair. A merge
updates three leaves and their ancestors, so a piece of ``n`` symbols takes ``O(n log n)`` time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from starwright.llm.batches import sizes_to_offsets

_TOMBSTONE = -1
_PAIR_BITS = 32

# Short pieces are common and merged in vectorized batches. Long ones are rare and merged one by one.
_MAX_VECTORIZED_WIDTH = 256
_LEAVES_PER_BATCH = 2**17


class MergeTable(NamedTuple):
    """Sorted mergeable pairs, their ranks, and the merged symbol for each rank.

    A trailing sentinel represents all other pairs. Its rank, ``never``, exceeds every real rank.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray

    @property
    def never(self) -> int:
        return len(self.made)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << _PAIR_BITS | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.never
        )


def build_merge_table(rules: Iterable[tuple[int, int, int]]) -> MergeTable:
    """Index (left, right, merged) rules given in priority order. Duplicate pairs keep the last rank."""
    rules = list(rules)
    ranks = {
        left << _PAIR_BITS | right: rank for rank, (left, right, _) in enumerate(rules)
    }
    entries = np.array([*sorted(ranks.items()), (2**63 - 1, len(rules))], np.int64)
    merged_symbols = np.array([merged for *_, merged in rules], np.int32)
    return MergeTable(entries[:, 0].copy(), entries[:, 1].copy(), merged_symbols)


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to each piece delimited by ``offsets``. Return the new symbols and offsets."""
    symbols = symbols.astype(np.int32)
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)

    for width in np.unique(
        widths[(widths > 1) & (widths <= _MAX_VECTORIZED_WIDTH)]
    ).tolist():
        same_width = np.flatnonzero(widths == width)
        for pieces in np.array_split(
            same_width, len(same_width) * width // _LEAVES_PER_BATCH + 1
        ):
            valid_mask = np.arange(width + 1) < sizes[pieces, None]
            positions = (offsets[pieces, None] + np.arange(width + 1))[valid_mask]
            rows = np.full(valid_mask.shape, _TOMBSTONE, np.int32)
            rows[valid_mask] = symbols[positions]
            _merge_vectorized(rows, merges)
            symbols[positions] = rows[valid_mask]

    if len(long_pieces := np.flatnonzero(widths > _MAX_VECTORIZED_WIDTH)):
        ranks = dict(zip(merges.pairs.tolist(), merges.ranks.tolist()))
        merged_symbols = merges.made.tolist()
        for piece in long_pieces:
            piece_symbols = symbols[offsets[piece] : offsets[piece + 1]]
            piece_symbols[:] = _merge_single_piece(
                piece_symbols.tolist(), int(widths[piece]), ranks, merged_symbols
            )

    keep_mask = symbols != _TOMBSTONE
    return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]


def _merge_single_piece(
    symbols: list[int], width: int, ranks: dict[int, int], merged_symbols: list[int]
) -> list:
    """Return the merged piece, with ``_TOMBSTONE`` where a symbol was merged into its predecessor."""
    size = len(symbols)
    sentinel_rank = len(merged_symbols)
    symbols = symbols + [_TOMBSTONE] * (width + 1 - size)
    next_pos = list(range(1, width + 2))
    prev_pos = list(range(-1, width))

    def compute_leaf(pos: int) -> int:
        return (
            ranks.get(
                symbols[pos] << _PAIR_BITS | symbols[next_pos[pos]], sentinel_rank
            )
            * width
            + pos
        )

    tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < sentinel_rank * width:
        rank, pos = divmod(tree[1], width)
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = merged_symbols[rank], _TOMBSTONE
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        for changed_pos in (max(prev_pos[pos], 0), pos, right_pos):
            node = width + changed_pos
            tree[node] = compute_leaf(changed_pos)
            while (node := node // 2) and (
                (child_min := min(tree[2 * node], tree[2 * node + 1])) != tree[node]
            ):
                tree[node] = child_min
    return symbols[:size]


def _merge_vectorized(rows: np.ndarray, merges: MergeTable) -> None:
    """Merge all ``_TOMBSTONE``-padded rows in place, as a vectorized ``_merge_single_piece``."""
    num_rows, stride = rows.shape
    width = stride - 1
    trees = np.empty((num_rows, 2 * width), np.int64)
    trees[:, width:] = merges.rank(rows[:, :-1], rows[:, 1:]) * width + np.arange(width)
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

    symbols = rows.reshape(-1)
    nodes = trees.reshape(-1)
    next_pos = np.arange(1, symbols.size + 1)
    prev_pos = np.arange(-1, symbols.size - 1)
    active_rows = np.arange(num_rows)
    while len(active_rows := active_rows[trees[active_rows, 1] < merges.never * width]):
        row_offset = active_rows * stride
        tree_offset = active_rows * 2 * width
        rank, pos_in_row = np.divmod(nodes[tree_offset + 1], width)
        pos = row_offset + pos_in_row
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = merges.made[rank], _TOMBSTONE
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos

        changed_pos = np.stack([np.maximum(prev_pos[pos], row_offset), pos, right_pos])
        node = changed_pos - row_offset + width
        ranks = merges.rank(symbols[changed_pos], symbols[next_pos[changed_pos]])
        nodes[tree_offset + node] = ranks * width + changed_pos - row_offset
        for _ in range(width.bit_length() - 1):
            node >>= 1
            left_child = tree_offset + 2 * node
            nodes[tree_offset + node] = np.minimum(
                nodes[left_child], nodes[left_child + 1]
            )
