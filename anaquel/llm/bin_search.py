"""Bin packing for one pool of items: best-fit decreasing, then local search to eliminate bins."""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack each item, largest first, into the fullest bin it fits; return bins of item indices."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        pos = bisect_left(open_bins, (sizes[item], 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve_by_exchanges(
    bins: list[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins while that increases the sum of squared fills.

    An exchange moves one or two items into a bin and up to two back. The objective rewards moving
    load from emptier bins to fuller ones, which concentrates free space in a few bins until they
    are empty. The objective is a bounded integer, so the search terminates.
    """
    search = _ExchangeSearch(bins, sizes, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _ExchangeSearch:
    """Local search state, with underfull bins indexed by the total item sizes they can donate."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[Bin] = [[] for _ in bins]
        self.fills = [0] * len(bins)
        self.offers: list[dict[int, tuple[int, ...]]] = [{} for _ in bins]
        # For each total size, the (fill, bin_id) of every bin that can donate it, emptiest first.
        self.donors: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        for bin_id, items in enumerate(bins):
            self._set(bin_id, items)

    def sweep(self) -> bool:
        """Try to fill each bin, fullest first, requeuing donors; return whether any bin changed."""
        queue = deque(
            sorted(range(len(self.bins)), key=lambda bin_id: -self.fills[bin_id])
        )
        changed = False
        while queue:
            target = queue.popleft()
            while exchange := self._best_exchange(target):
                donor, incoming, outgoing = exchange
                self._set(
                    target,
                    [*(i for i in self.bins[target] if i not in outgoing), *incoming],
                )
                self._set(
                    donor,
                    [*(i for i in self.bins[donor] if i not in incoming), *outgoing],
                )
                queue.append(donor)
                changed = True
        return changed

    def _best_exchange(
        self, target: int
    ) -> tuple[int, tuple[int, ...], tuple[int, ...]] | None:
        """Return the highest-gain (donor, incoming, outgoing) exchange for ``target``, or None."""
        fill = self.fills[target]
        best = None
        best_gain = 0
        if not 0 < fill < self.capacity:
            return None
        for outgoing_size, outgoing in [(0, ()), *self.offers[target].items()]:
            for delta in range(self.capacity - fill, 0, -1):
                for donor_fill, donor in self.donors[outgoing_size + delta][:2]:
                    gain = delta * (fill + delta - donor_fill)
                    if gain > best_gain and donor != target:
                        best = (
                            donor,
                            self.offers[donor][outgoing_size + delta],
                            outgoing,
                        )
                        best_gain = gain
        return best

    def _set(self, bin_id: int, items: Bin) -> None:
        for size in self.offers[bin_id]:
            self.donors[size].pop(
                bisect_left(self.donors[size], (self.fills[bin_id], bin_id))
            )
        self.bins[bin_id] = items
        self.fills[bin_id] = sum(self.sizes[item] for item in items)
        self.offers[bin_id] = (
            self._subsets(items) if self.fills[bin_id] < self.capacity else {}
        )
        for size in self.offers[bin_id]:
            insort(self.donors[size], (self.fills[bin_id], bin_id))

    def _subsets(self, items: Bin) -> dict[int, tuple[int, ...]]:
        """Map each total size reachable with one or two items to one such subset."""
        items_by_size: dict[int, list[int]] = {}
        for item in items:
            items_by_size.setdefault(self.sizes[item], []).append(item)
        candidates = [
            item for same_size in items_by_size.values() for item in same_size[:2]
        ]
        pairs = {
            self.sizes[a] + self.sizes[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {self.sizes[item]: (item,) for item in candidates}
