"""Longest common subsequence using the bit-vector algorithm of Crochemore et al. (IPL 2001)."""

from collections.abc import Sequence


def longest_common_subsequence(
    pattern: Sequence[int], text: Sequence[int]
) -> list[tuple[int, int]]:
    """Return a longest common subsequence as pairs of indices into ``pattern`` and ``text``."""
    term_masks: dict[int, int] = {}
    for pos, term in enumerate(pattern):
        term_masks[term] = term_masks.get(term, 0) | 1 << pos
    # In the row for a text position, bit i is clear if pattern[i] extends the subsequence.
    full_mask = (1 << len(pattern)) - 1
    rows = [(-1, full_mask)]
    for pos, term in enumerate(text):
        row = rows[-1][1]
        if match_mask := row & term_masks.get(term, 0):
            rows.append((pos, ((row + match_mask) | (row - match_mask)) & full_mask))
    pairs, prefix_mask = [], full_mask
    for (pos, row), (_, prev_row) in zip(rows[::-1], rows[-2::-1]):
        if (row & prefix_mask).bit_count() < (prev_row & prefix_mask).bit_count():
            pattern_pos = (term_masks[text[pos]] & prefix_mask).bit_length() - 1
            pairs.append((pattern_pos, pos))
            prefix_mask = (1 << pattern_pos) - 1
    return pairs[::-1]
