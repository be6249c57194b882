"""Helpers for editing text by half-open ranges of code points."""

from collections.abc import Iterable


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_ranges(text: str, ranges: list[tuple[int, int]], filler: str = "") -> str:
    """Replace each range in `text` with `filler`. The ranges must be sorted and non-overlapping."""
    boundaries = [0, *(boundary for span in ranges for boundary in span), len(text)]
    return filler.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
