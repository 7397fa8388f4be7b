"""Word, symbol and repetition metrics used by the quality rules and classifier."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from anaquel.llm.arrays import count_per_segment, sizes_to_offsets
from anaquel.llm.texts import Words, as_struct, map_texts, utf8_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def text_measures() -> Column:
    """Return a struct of counts over the full ``text``; all are 0 for null or empty text.

    - ``n_words``: tokens delimited by ASCII whitespace; ``word_chars``: their total code points.
    - ``n_symbols``: characters in ``SYMBOLS``; ``n_capitals``: A to Z; ``n_digits``: 0 to 9.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a five-word shingle that occurs more than once.
    """
    return map_texts(lambda: measure, ", ".join(f"{name} long" for name in MEASURES))


def measure(texts: pa.LargeStringArray) -> pa.StructArray:
    """Compute ``text_measures`` for one chunk of texts."""
    data, offsets = utf8_bytes(texts)
    words = Words.of(data, offsets)
    word_bytes = np.diff(sizes_to_offsets(words.byte_lengths)[words.offsets])
    continuation_bytes = count_per_segment((data & 0xC0) == 0x80, offsets)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    lines_per_text = [
        [line for line in data[start:end].tobytes().split(b"\n") if line.strip()]
        for start, end in pairwise(offsets)
    ]
    return as_struct(
        n_words=np.diff(words.offsets),
        word_chars=word_bytes - continuation_bytes,
        n_symbols=count_per_segment(is_symbol, offsets),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=_flag_repeated_words(words),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_capitals=count_per_segment((data >= ord("A")) & (data <= ord("Z")), offsets),
        n_digits=count_per_segment((data >= ord("0")) & (data <= ord("9")), offsets),
    )


def _flag_repeated_words(words: Words) -> np.ndarray:
    all_shingles = words.shingles(REPEAT_WINDOW)
    repeated_word_counts = np.zeros(len(words.offsets) - 1, np.int64)
    for i in np.flatnonzero(np.diff(words.offsets) > REPEAT_WINDOW):
        shingles = all_shingles[
            words.offsets[i] : words.offsets[i + 1] - REPEAT_WINDOW + 1
        ]
        sorted_shingles = np.sort(shingles)
        duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        if len(duplicates):
            candidates = duplicates.take(
                np.searchsorted(duplicates, shingles), mode="clip"
            )
            gaps = np.diff(np.flatnonzero(candidates == shingles))
            repeated_word_counts[i] = (
                np.minimum(gaps, REPEAT_WINDOW).sum() + REPEAT_WINDOW
            )
    return repeated_word_counts
