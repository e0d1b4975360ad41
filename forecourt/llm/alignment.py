"""Banded edit distance, computed column by column with the bit-vector algorithm of Myers (1999)."""

import numpy as np

# Near duplicates align within a narrow band, so start small and widen only when needed.
INITIAL_BAND_WIDTH = 512
STRIP_COLUMNS = 1_024


def edit_distance(
    left: np.ndarray,
    right: np.ndarray,
    max_edits: int,
    band: int = INITIAL_BAND_WIDTH,
    strip_size: int = STRIP_COLUMNS,
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``.

    ``band`` and ``strip_size`` affect only performance, not the result.
    """
    rows, columns = left.tolist(), right.tolist()
    while True:
        band = min(band, max_edits)
        if (
            abs(len(rows) - len(columns)) <= band
            and (distance := _banded_edit_distance(rows, columns, band, strip_size))
            <= band
        ):
            return distance
        if band == max_edits:
            return None
        band *= 4


def _banded_edit_distance(
    rows: list[int], columns: list[int], max_edits: int, strip_size: int
) -> int:
    """Return the edit distance if it is at most ``max_edits``, otherwise some value above ``max_edits``.

    Each strip of columns covers only the rows reachable within ``max_edits``. The bit vectors ``vp`` and
    ``vn`` hold a column's positive and negative vertical deltas, starting from ``top_score`` at row ``top``.
    """
    length_diff = len(columns) - len(rows)
    slack = (max_edits - abs(length_diff)) // 2
    top = bottom = top_score = vp = vn = 0
    for start in range(0, max(len(columns), 1), strip_size):
        strip = columns[start : start + strip_size]
        n_added = (
            min(len(rows), start + len(strip) - min(length_diff, 0) + slack) - bottom
        )
        n_dropped = max(0, start - max(length_diff, 0) - slack) - top
        vp |= ((1 << n_added) - 1) << (bottom - top)
        top_score += (
            (vp % (1 << n_dropped)).bit_count()
            - (vn % (1 << n_dropped)).bit_count()
            + len(strip)
        )
        vp = vp >> n_dropped
        vn = vn >> n_dropped
        top = top + n_dropped
        bottom = bottom + n_added

        band_mask = (1 << (bottom - top)) - 1
        match_masks = dict.fromkeys(strip, 0)
        for i, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << i
        for match_mask in map(match_masks.get, strip):
            d0 = (
                (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            )  # Zero diagonal deltas.
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1  # Positive horizontal deltas.
            vp = ((vp & d0) << 1 | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return top_score + vp.bit_count() - vn.bit_count()
