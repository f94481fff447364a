"""Banded bit-parallel edit distance, vectorized over pairs of strings."""

import numpy as np

from busbar.llm.arrays import RaggedArray

MAX_BAND_EDITS = 30
_STRIDE = np.arange(32)


def within_edit_distance(
    strings: RaggedArray, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return whether each (`left`, `right`) pair of rows has a Levenshtein distance of at most `max_edits`.

    Uses Hyyrö's diagonal variant of Myers' bit-vector algorithm: one machine word holds the vertical deltas of the
    `2 * max_edits + 1` cells around the diagonal, and the band shifts down one row per column. A pair exits early once
    the distance on the diagonal ending in the last cell exceeds `max_edits`. Common prefixes and suffixes are skipped
    first.
    """
    values = strings.values
    row_start = strings.offsets[left]
    row_end = strings.offsets[left + 1]
    column_start = strings.offsets[right]
    column_end = strings.offsets[right + 1]
    length_diff = (row_end - row_start) - (column_end - column_start)
    min_length = np.minimum(row_end - row_start, column_end - column_start)
    prefix_length = _common_run_length(values, row_start, column_start, min_length, 1)
    suffix_length = _common_run_length(
        values, row_end - 1, column_end - 1, min_length - prefix_length, -1
    )

    band = np.arange(-max_edits, max_edits + 1)
    bits = 1 << np.arange(len(band))
    mask = (1 << len(band)) - 1
    vertical_neg = np.full(len(left), (1 << max_edits) - 1)
    state = (
        np.arange(len(left)),
        row_start + prefix_length,
        column_start + prefix_length,
        column_end - suffix_length,
    )
    state += (
        max_edits + length_diff,
        np.abs(length_diff),
        mask & ~vertical_neg,
        vertical_neg,
    )
    is_match = np.zeros(len(left), bool)
    while len(state[0]):
        pair, _, column, stop, _, edits, _, _ = state
        is_match[pair[(column == stop) & (edits <= max_edits)]] = True
        active = np.flatnonzero((column < stop) & (edits <= max_edits))
        pair, row, column, stop, diagonal, edits, vertical_pos, vertical_neg = (
            array[active] for array in state
        )

        match_bits = (
            values.take(row[:, None] + band, mode="clip") == values[column][:, None]
        ) @ bits
        diagonal_zero = (
            (((match_bits & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_bits
            | vertical_neg
        ) & mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        shifted_zero = diagonal_zero >> 1
        state = (
            pair,
            row + 1,
            column + 1,
            stop,
            diagonal,
            edits + (~diagonal_zero >> diagonal & 1),
        )
        state += (
            (horizontal_neg | ~(shifted_zero | horizontal_pos)) & mask,
            shifted_zero & horizontal_pos,
        )
    return is_match


def _common_run_length(
    values: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive equal values from positions `a` and `b` in the given `direction`, up to `limit`."""
    lengths = np.zeros_like(limit)
    active = np.flatnonzero(limit)
    while len(active):
        steps = direction * (lengths[active, None] + _STRIDE)
        mismatches = values.take(a[active, None] + steps, mode="clip") != values.take(
            b[active, None] + steps, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), len(_STRIDE)
        )
        active = active[~has_mismatch & (lengths[active] < limit[active])]
    return np.minimum(lengths, limit)
