"""Pre-tokenization: split texts into the words within which byte-level BPE applies merges.

A word is an English contraction, a run of letters, of digits or of other symbols with an optional
leading space, or a run of whitespace. A whitespace run followed by text is split before its last
character. Boundaries come from a vectorised comparison of the classes of adjacent characters.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedweir.llm.texts import TextArray

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# The characters with Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points.tolist()))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[_WHITE_SPACE] = SPACE
    return classes


def find_word_boundaries(texts: TextArray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over the UTF-8 bytes of ``texts``, plus an entry for the end."""
    data = texts.data
    byte_classes = _byte_classes(data, classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    last_space = np.flatnonzero(
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    for _ in range(2):
        last_space -= (data[last_space] & 0xC0) == 0x80
    is_word_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + 1 + len(suffix)] = True
    return is_word_boundary


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    byte_classes = classes.take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        byte_classes[starts + np.arange(width)[:, None]] = classes[code_points]
    return byte_classes
