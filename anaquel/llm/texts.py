"""Helpers for vectorized text UDFs and for reading words directly from Arrow buffers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from anaquel.llm.arrays import (
    GOLDEN_GAMMA,
    split_by_weight,
    expand_segments,
    sizes_to_offsets,
    mix64,
)

# Approximate chunk size. A longer text is processed unsplit in its own chunk, so task memory
# scales with the longest text rather than the partition size.
CHUNK_BYTES = 1 << 18
# Fixed overhead added to each text's size, which bounds the number of texts in a chunk.
_BYTES_PER_TEXT = 256

TextFunction = Callable[[pa.LargeStringArray], pa.Array]


def map_texts(
    func_factory: Callable[[], TextFunction], result_type: str, text: str = "text"
) -> Column:
    """Map each text to a value with an Arrow UDF, calling ``func_factory`` once per task.

    The function it returns receives chunks of texts, with nulls replaced by empty strings and
    invalid UTF-8 by the replacement character.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return arrow_udf(apply, result_type).asNondeterministic()(make_valid_utf8(text))


def iter_chunks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive chunks of about ``CHUNK_BYTES``, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    cumulative_bytes = utf8_bytes(texts)[1] + _BYTES_PER_TEXT * np.arange(
        len(texts) + 1
    )
    for start, end in split_by_weight(cumulative_bytes, CHUNK_BYTES):
        yield texts[start:end]


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the offsets of the text boundaries."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words in a chunk of texts, delimited by ASCII whitespace."""

    hashes: np.ndarray
    starts: np.ndarray
    byte_lengths: np.ndarray
    # The words of text i are in the slice offsets[i]:offsets[i + 1].
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Extract words from the bytes and offsets returned by ``utf8_bytes``."""
        is_space = is_white_space(data)
        can_start = np.append(True, is_space)
        can_end = np.append(is_space, True)
        can_start[text_offsets] = can_end[text_offsets] = True
        starts = np.flatnonzero(can_start[:-1] & ~is_space)
        lengths = np.flatnonzero(can_end[1:] & ~is_space) + 1 - starts
        hashes = hash_spans(data, starts, lengths)
        return cls(hashes, starts, lengths, np.searchsorted(starts, text_offsets))

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at its text's end."""
        counts = np.diff(self.offsets)
        remaining_words = np.repeat(self.offsets[1:], counts) - np.arange(
            len(self.hashes)
        )
        shingles = self.hashes.copy()
        for step in range(1, size):
            shingles *= GOLDEN_GAMMA
            shingles[:-step] += self.hashes[step:] * (remaining_words[:-step] > step)
        return shingles


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(
        block_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        salt = remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        return mix64((uint64_view[block_starts] << unused_bits) + salt)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    span, block = expand_segments(tail_block_counts)
    offsets = 8 * (block + 1)
    tail_hashes = hash_blocks(
        starts[long_spans][span] + offsets, lengths[long_spans][span] - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_block_counts)[:-1]
    )
    return hashes
