"""Approximate substring search for many items at once, based on the q-gram lemma.

A window of w characters that matches a text with at most k edits shares at least
w - q + 1 - k*q of its q-grams with that text, on at most k + 1 adjacent diagonals (Rasmussen,
Stoye and Myers, "Efficient q-Gram Filters for Finding All epsilon-Matches over a Given Length",
2006). Filtering on the shared q-gram count per diagonal band therefore has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from anaquel.llm.arrays import split_by_weight, expand_segments, sizes_to_offsets
from anaquel.llm.folding import NormalizedTexts, TextNormalizer

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# These batch sizes only bound memory use per step; all hits and regions are still processed.
_HITS_AT_ONCE = 1 << 18
_REGION_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Match settings: a text matches an item if it contains an item window within the edit budget.

    Windows of ``window`` characters start every ``stride`` characters, with the last aligned to the
    end of the item; a shorter item forms a single window. The edit budget is ``error_rate`` times
    the window length, capped so that at least one q-gram stays intact. Items shorter than
    ``min_length`` are indistinguishable from ordinary prose and never match. Case, punctuation and
    whitespace are ignored.

    The default stride of 1 detects a quote at any position in the item.
    """

    window: int = 64
    stride: int = 1
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for a window of the given length."""
        return np.minimum(
            np.floor(self.error_rate * length).astype(int), length // self.q - 1
        )


class Passage(NamedTuple):
    """A text span merging one item's overlapping window matches, with their minimum edit count."""

    item: int
    start: int
    end: int
    edits: int


class QGramIndex:
    """An inverted q-gram index over a list of items and their sliding windows."""

    def __init__(self, items: list[str], rule: MatchRule):
        self._rule = rule
        self._folding = TextNormalizer(digits=True)
        normalized = self._folding.apply(items)
        self._codes = normalized.codes
        self._item_starts = normalized.offsets[:-1]
        lengths = np.diff(normalized.offsets) - 1
        is_indexable = lengths >= max(rule.min_length, rule.q)

        self._widths = np.minimum(lengths, rule.window)
        self._budgets = rule.edit_budget(self._widths)
        self._thresholds = self._widths - rule.q + 1 - self._budgets * rule.q
        # Bands span two cells of diagonals and overlap by one, so each match fits in a single band.
        self._cell = max(int(rule.edit_budget(rule.window)), 1)

        last_start = lengths - self._widths
        window_counts = is_indexable * (-(-last_start // rule.stride) + 1)
        item, window_idx = expand_segments(window_counts)
        start_in_item = np.minimum(window_idx * rule.stride, last_start[item])
        self._window_items = item
        self._window_starts = normalized.offsets[item] + start_in_item

        item, gram_offset = expand_segments(is_indexable * (lengths - rule.q + 1))
        positions = normalized.offsets[item] + gram_offset
        self._slot_bits = min(len(positions).bit_length() + 4, 24)
        slots = self._slots(normalized.codes)[positions]
        slot_order = np.argsort(slots)
        self._gram_items = item[slot_order]
        self._gram_positions = positions[slot_order]
        counts = np.zeros((1 << self._slot_bits) + 1, np.int32)
        np.add.at(counts, slots + 1, 1)
        self._slot_used = counts[1:] > 0
        self._slot_grams = np.cumsum(counts, out=counts)

    def search(self, texts: list[str]) -> list[list[Passage]]:
        """Return the matching passages in each text.

        Offsets are in code points of the original text. Starts are accurate to within the edits.
        """
        normalized = self._folding.apply(texts)
        matches = set()
        for regions in self._regions(normalized):
            for offset in range(0, regions.shape[1], _REGION_BATCH_SIZE):
                candidates = self._with_aligned_core(
                    normalized, regions[:, offset:][:, :_REGION_BATCH_SIZE]
                )
                matches.update(self._align(normalized, *candidates))
        passages: list[list[Passage]] = [[] for _ in texts]
        for text_idx, item, start, end, edits in sorted(matches):
            text_passages = passages[text_idx]
            if (
                text_passages
                and text_passages[-1].item == item
                and text_passages[-1].end >= start
            ):
                prev = text_passages.pop()
                start = prev.start
                end = max(end, prev.end)
                edits = min(edits, prev.edits)
            text_passages.append(Passage(item, start, end, edits))
        return passages

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only add candidate hits."""
        n_grams = max(len(codes) - self._rule.q + 1, 0)
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(self._rule.q):
            hashes += codes[offset : offset + n_grams]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _regions(self, normalized: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield regions with enough shared q-grams, as arrays with text, window and band rows."""
        slots = self._slots(normalized.codes)
        positions = np.flatnonzero(self._slot_used.take(slots))
        slots = slots[positions]
        first_grams = self._slot_grams.take(slots)
        counts = self._slot_grams.take(slots + 1) - first_grams
        for start, end in split_by_weight(sizes_to_offsets(counts), _HITS_AT_ONCE):
            # Overlap batches by the maximum match length so all hits of a match share a batch.
            position_idx, slot_offset = expand_segments(
                counts[start : end + self._rule.window + self._cell]
            )
            grams = first_grams[start:][position_idx] + slot_offset
            yield self._dense_regions(
                normalized, positions[start:][position_idx], grams
            )

    def _dense_regions(
        self, normalized: NormalizedTexts, positions: np.ndarray, grams: np.ndarray
    ) -> np.ndarray:
        items = self._gram_items[grams]
        gram_positions = self._gram_positions[grams]
        cells = (positions - gram_positions + len(self._codes)) // self._cell
        candidates = self._in_dense_band(items, cells)
        items = items[candidates]
        gram_positions = gram_positions[candidates]
        cells = cells[candidates]
        texts = (
            np.searchsorted(normalized.offsets, positions[candidates], side="right") - 1
        )

        hit, band_offset = expand_segments(np.full(len(texts), 2))
        hits = np.array(
            [texts[hit], items[hit], cells[hit] + band_offset, gram_positions[hit]]
        )
        return self._dense_windows(hits[:, np.lexsort(hits[::-1])])

    def _dense_windows(self, hits: np.ndarray) -> np.ndarray:
        """Find candidate regions in ``hits``, sorted by its rows: text, item, band and position.

        Each window is enumerated from its first hit: it must start after the previous hit, and late
        enough to cover the last hit required by the q-gram threshold. Other windows are skipped.
        """
        texts, items, bands, positions = hits
        is_new_band = np.diff(hits[:3], prepend=-1).any(axis=0)
        band_ids = np.cumsum(is_new_band)
        required_end = np.arange(len(items)) + self._thresholds[items]
        first = np.flatnonzero(required_end <= len(items))
        first = first[band_ids[required_end[first] - 1] == band_ids[first]]

        min_start = np.maximum(
            positions[required_end[first] - 1]
            + self._rule.q
            - self._widths[items[first]],
            np.where(
                is_new_band[first],
                self._item_starts[items[first]],
                positions[first - 1] + 1,
            ),
        )
        begin = np.searchsorted(self._window_starts, min_start)
        end = np.searchsorted(self._window_starts, positions[first], side="right")
        hit, window_offset = expand_segments(np.maximum(end - begin, 0))
        return np.array(
            [texts[first[hit]], begin[hit] + window_offset, bands[first[hit]]]
        )

    def _in_dense_band(self, items: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return indices of hits in bands that meet the q-gram threshold over the whole item."""
        keys = (items << 32) | cells
        unique_keys, counts = np.unique(keys, return_counts=True)
        is_adjacent = np.diff(unique_keys) == 1
        next_counts = np.append(counts[1:] * is_adjacent, 0)
        prev_counts = np.append(0, counts[:-1] * is_adjacent)
        dense_keys = unique_keys[
            counts + np.maximum(next_counts, prev_counts)
            >= self._thresholds[unique_keys >> 32]
        ]
        # Prefilter on the cell alone, which is cheap and leaves few full keys to compare.
        candidates = np.flatnonzero(
            np.isin(cells, dense_keys & 0xFFFFFFFF, kind="table")
        )
        return candidates[np.isin(keys[candidates], dense_keys)]

    def _with_aligned_core(
        self, normalized: NormalizedTexts, regions: np.ndarray
    ) -> np.ndarray:
        """Prune groups of adjacent windows whose shared substring exceeds the edit budget.

        A substring never needs more edits than the full window, so no match is lost.
        """
        texts, windows, bands = regions
        items = self._window_items[windows]
        starts = self._window_starts[windows]
        start_buckets = starts // max(self._rule.window // 2, 1)
        is_new_group = np.diff([texts, items, bands, start_buckets], prepend=-1).any(
            axis=0
        )
        first = np.flatnonzero(is_new_group)
        begin = np.maximum.reduceat(starts, first)
        end = np.minimum.reduceat(starts, first) + self._widths[items[first]]
        edits, _ = self._fewest_edits(
            normalized, texts[first], begin, end - begin, bands[first]
        )
        return regions[:, edits[np.cumsum(is_new_group) - 1] <= self._budgets[items]]

    def _align(
        self,
        normalized: NormalizedTexts,
        texts: np.ndarray,
        windows: np.ndarray,
        bands: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Return (text, item, start, end, edits) for each window that aligns within its band."""
        items = self._window_items[windows]
        starts = self._window_starts[windows]
        widths = self._widths[items]
        begin = normalized.offsets[texts]
        end = normalized.offsets[texts + 1]
        edits, match_ends = self._fewest_edits(normalized, texts, starts, widths, bands)
        first, last = (
            normalized.origins[np.clip(position, begin, end - 2)]
            - normalized.text_origins[texts]
            for position in (match_ends - widths, match_ends - 1)
        )
        matches = np.array([texts, items, first, last + 1, edits])[
            :, edits <= self._budgets[items]
        ]
        return map(tuple, matches.T.tolist())

    def _fewest_edits(
        self,
        normalized: NormalizedTexts,
        texts: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        bands: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance and match end position for each item substring.

        The computation is vectorized across substrings and advances one character at a time.
        ``costs[d]`` is the minimum edit distance for the current prefix ending on band diagonal d.
        """
        n_diagonals = 2 * self._cell
        band_starts = starts + (bands - 1) * self._cell - len(self._codes)
        positions = band_starts + np.arange(self._rule.window + n_diagonals)[:, None]
        begin = normalized.offsets[texts]
        end = normalized.offsets[texts + 1]
        text_codes = normalized.codes.take(positions, mode="clip") * (
            (positions >= begin) & (positions < end)
        )

        gap_costs = np.arange(n_diagonals, dtype=np.int32)[:, None]
        costs = np.zeros((n_diagonals, len(texts)), np.int32)
        final_costs = costs.copy()
        for row in range(widths.max(initial=0)):
            item_codes = self._codes.take(starts + row, mode="clip")
            next_costs = costs + (text_codes[row : row + n_diagonals] != item_codes)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            np.copyto(final_costs, costs, where=widths == row + 1)

        return final_costs.min(axis=0), band_starts + widths + final_costs.argmin(
            axis=0
        )
