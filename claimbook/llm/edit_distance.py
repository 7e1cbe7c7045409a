"""Vectorized, bounded edit distance for batches of string pairs."""

from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# One edit removes at most two character bigrams from a string and adds at most two.
SIGNATURE_BITS_PER_EDIT = 4
# A band of 2 * limit + 1 cells and its carry must fit a signed 64-bit word.
MAX_SUPPORTED_EDITS = 30

_PAIRS_PER_BATCH = 512
_COLUMNS_PER_STEP = 8192
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SENTINEL_CODE_POINT = 0xFFFFFFFF


class CodePointMatrix:
    """Strings of similar length stored as rows of code points, with their common prefix and suffix removed."""

    def __init__(self, strings: list[str]):
        # Removing a common prefix and reversing all strings both preserve edit distances.
        for _ in ("start", "end"):
            prefix_length = len(commonprefix(strings))
            strings = [string[prefix_length:][::-1] for string in strings]
        self.lengths = np.array(list(map(len, strings)))
        self.points = (
            np.array(strings, f"U{self.lengths.max() + 1}")
            .view(np.uint32)
            .reshape(len(strings), -1)
        )

    def signatures(self) -> np.ndarray:
        """Return a 64-bit signature per string, in which each character bigram flips one bit."""
        bits = (
            self.points[:, :-1] * _HASH_MULTIPLIER + self.points[:, 1:]
        ) * _HASH_MULTIPLIER >> np.uint64(58)
        in_bounds = np.arange(1, self.points.shape[1]) < self.lengths[:, None]
        return np.bitwise_xor.reduce(in_bounds << bits, axis=1)

    def distances(self, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
        """Return the edit distance for each pair of string indices, capped at ``limit + 1``."""
        batches = (
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(left) + 1, _PAIRS_PER_BATCH)
        )
        return np.concatenate(
            [self._banded(left[batch], right[batch], limit) for batch in batches]
        )

    def _banded(self, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
        """Compute edit distances with the bit-parallel diagonal band algorithm (Hyyrö, 2003).

        Bit t of a word is the cell t - limit rows below the diagonal. ``vp`` and ``vn`` mark the cells with a
        vertical delta of +1 or -1 from the cell above. Each pair exits as soon as its result is known.

        Within the limit, only a few columns change a pair's band. Each step therefore evaluates many columns
        against the current band and skips to the first that changes it, which keeps long strings fast.
        """
        padded = np.pad(
            self.points, ((0, 0), (limit, limit)), constant_values=_SENTINEL_CODE_POINT
        )
        band_windows = sliding_window_view(padded, 2 * limit + 1, axis=1)
        bit_values = 1 << np.arange(2 * limit + 1)
        band_mask = (2 << 2 * limit) - 1
        length_diff = self.lengths[left] - self.lengths[right]
        results = np.full(len(left), limit + 1)
        vn = np.full(len(left), (1 << limit) - 1)
        pairs, column = np.arange(len(left)), np.zeros(len(left), int)
        distance, vp = np.abs(length_diff), band_mask ^ vn
        while True:
            within_limit = distance <= limit
            at_end = self.lengths[right[pairs]] == column
            results[pairs[within_limit & at_end]] = distance[within_limit & at_end]
            active = np.flatnonzero(within_limit & ~at_end)[:, None]
            if not active.size:
                return results
            pairs, column, distance, vp, vn = (
                array[active] for array in (pairs, column, distance, vp, vn)
            )

            n_columns = min(self.points.shape[1], _COLUMNS_PER_STEP // len(pairs) + 1)
            lookahead = np.minimum(
                column + np.arange(n_columns), self.lengths[right[pairs]] - 1
            )
            match_mask = (
                band_windows[left[pairs], lookahead]
                == self.points[right[pairs], lookahead, None]
            ) @ bit_values
            diagonal_zero, next_vp, next_vn = _compute_next_column(
                match_mask, vp, vn, band_mask
            )
            cost = ~diagonal_zero >> (limit + length_diff[pairs]) & 1
            should_stop = (cost > 0) | (next_vp != vp) | (next_vn != vn)
            should_stop[:, -1] = True
            first_stop = np.arange(len(pairs)), should_stop.argmax(axis=1)
            pairs, column, distance = (
                pairs[:, 0],
                lookahead[first_stop] + 1,
                distance[:, 0] + cost[first_stop],
            )
            vp, vn = next_vp[first_stop], next_vn[first_stop]


def _compute_next_column(
    match_mask: np.ndarray, vp: np.ndarray, vn: np.ndarray, band_mask: int
) -> tuple[np.ndarray, ...]:
    """Return the mask of cells with a zero diagonal delta, and the updated vertical deltas ``vp`` and ``vn``."""
    diagonal_zero = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
    hp = vn | ~(diagonal_zero | vp)
    hn = diagonal_zero & vp
    return (
        diagonal_zero,
        (hn | ~(diagonal_zero >> 1 | hp)) & band_mask,
        diagonal_zero >> 1 & hp,
    )
