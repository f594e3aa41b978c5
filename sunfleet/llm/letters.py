"""Texts as arrays of code points: letters, their scripts, and the words they form."""

from __future__ import annotations

from functools import cache

import numpy as np

# First and last code point of each script, the unit in which languages are told apart first.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)], "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)], "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPTS) + 2  # 0: not a letter, 1: a letter of another script


@cache
def script_table() -> np.ndarray:
    """The script number of every code point."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    table = letter.astype(np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), start=2):
        for first, last in ranges:
            table[first:last + 1][letter[first:last + 1]] = number
    return table


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, a zero after each, and where each text starts."""
    flat = np.frombuffer("".join(f"{t or ''}\0" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    return flat, np.cumsum(sizes) - sizes
