"""Integer sets stored as bitmaps, where each 64-bit *word* covers 64 consecutive integers."""

from __future__ import annotations


def bitmap_word_index(number: str) -> str:
    """Return the index of the word that contains ``number``."""
    return f"shiftright({number}, 6)"


def bitmap_bit_mask(number: str) -> str:
    """Return the bit mask for ``number`` within its word. Aggregate masks with ``bit_or``."""
    return f"shiftleft(1L, int({number} & 63))"


def bitmap_contains(word: str, number: str) -> str:
    """Check whether the bit for ``number`` is set in its ``word``."""
    return f"(getbit({word}, int(({number}) & 63)) = 1)"
