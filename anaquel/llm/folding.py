"""Text normalization to lowercase, single-spaced words, so that formatting is ignored."""

import sys
from typing import NamedTuple

import numpy as np

from anaquel.llm.arrays import sizes_to_offsets

_SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Concatenated code points of normalized texts. Each word is followed by one space."""

    codes: np.ndarray
    # Text i is codes[offsets[i] : offsets[i + 1]].
    offsets: np.ndarray
    # Offsets of each code point and of each text in the concatenated original texts.
    origins: np.ndarray
    text_origins: np.ndarray


class TextNormalizer:
    """Lowercases letters, optionally keeps ``digits``, and collapses other runs to one space."""

    def __init__(self, digits: bool):
        self._is_kept = str.isalnum if digits else str.isalpha
        # Lazily populated lookup table; 0 marks a code point that has not been seen yet.
        self._table = np.zeros(sys.maxunicode + 1, "<u4")

    def apply(self, texts: list[str]) -> NormalizedTexts:
        """Normalize all texts in one pass."""
        raw_codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        codes = self._table.take(raw_codes)
        if not codes.all():
            for code in np.unique(raw_codes[codes == 0]).tolist():
                self._table[code] = self._fold(chr(code))
            codes = self._table.take(raw_codes)
        in_word = codes != _SPACE
        origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        text_origins = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        offsets = np.searchsorted(origins, text_origins)
        return NormalizedTexts(codes.take(origins), offsets, origins, text_origins)

    def _fold(self, character: str) -> int:
        return ord(character.lower()[0]) if self._is_kept(character) else _SPACE
