"""Search a batch of texts for approximate matches of any window (probe) of a bounded set of items.

By the q-gram lemma, a probe of `n` characters that matches with at most `k` edits shares at least
`n - q + 1 - k * q` q-grams with the text, all on `k + 1` adjacent diagonals. Diagonals are binned, and each pair
of adjacent bins forms a band, so bands overlap and no match falls between them. An item's q-grams are indexed
once, and within each band the bound is checked for the probe at every offset. Only probes that meet the bound
are aligned. The filter has no false negatives, and the alignment step removes all false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tellerworks.llm.batches import code_points, concat_ranges

_HITS_PER_STEP = 2**19
_PROBES_PER_STEP = 2**12
_BINS_PER_ITEM = 2**34
_MULTIPLIER = np.uint32(0x9E3779B1)
_MARGIN, _GAP = 0, ord(" ")
# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching.

    Matching is case-insensitive, and each run of non-alphanumeric characters is collapsed to one space. A probe is
    any `probe_length` consecutive characters of an item, and the item matches if any probe does with at most
    `error_rate` edits per character. A shorter item is a single probe. Items shorter than `shortest_item` are
    skipped, because a match would not be meaningful.
    """

    probe_length: int = 100
    shortest_item: int = 32
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.shortest_item, self.probe_length + 1)
        if not lengths.size or self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "Every match must share a q-gram: lower q or the error rate, or use longer probes."
            )

    def edits(self, length: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for a probe of the given length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a match shares with its probe."""
        return length - self.q + 1 - self.q * self.edits(length)


class ProbeIndex:
    """An inverted index from q-grams to their positions in a set of items."""

    def __init__(self, items: Sequence[str], config: MatchConfig):
        self._q = config.q
        probe_length = config.probe_length
        self._drift = int(config.edits(np.array(probe_length)))
        self._bin = self._drift + 1
        self._margin = probe_length + 6 * self._bin
        normalized_chars = (
            char.lower()[0] if char.isalnum() else " "
            for char in map(chr, range(_CODE_POINTS))
        )
        self._folding = np.r_[
            np.uint32(_MARGIN), code_points("".join(normalized_chars))[1:]
        ]

        normalized_items = [
            self._fold(item.replace("\0", " ") + " ")[:-1] for item in items
        ]
        self._sizes = np.array([len(item) for item in normalized_items], np.int64)
        self._starts = self._sizes.cumsum() - self._sizes
        self._symbols = np.concatenate(
            [*normalized_items, np.zeros(probe_length, np.uint32)]
        )
        self._lengths = np.minimum(self._sizes, probe_length)
        self._budgets, self._needed = config.edits(self._lengths), config.shared_grams(
            self._lengths
        )

        # Allocate 32 slots per q-gram. Hash collisions only add false positives, which alignment then rejects.
        self._slot_bits = min(self._symbols.size.bit_length() + 5, 24)
        n_grams = np.where(
            self._sizes < config.shortest_item, 0, self._sizes - self._q + 1
        )
        item_ids = np.repeat(np.arange(len(n_grams)), n_grams)
        offsets = concat_ranges(np.zeros_like(n_grams), n_grams)
        slots = self._slots(self._symbols)[self._starts[item_ids] + offsets]
        order = np.argsort(slots)
        # Identify each diagonal by where the item would end in the text, so diagonals are never negative.
        self._entries = (
            item_ids * _BINS_PER_ITEM * self._bin + self._sizes[item_ids] - offsets
        )[order]
        self._offsets = offsets[order].astype(np.int32)
        used_slots, slot_counts = np.unique(slots, return_counts=True)
        self._first_entry = np.r_[0, 0, slot_counts.cumsum()]
        self._gram_in_slot = np.zeros(
            2**self._slot_bits, np.min_scalar_type(len(used_slots))
        )
        self._gram_in_slot[used_slots] = np.arange(1, len(used_slots) + 1)

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return one dict per text, mapping each matching item's index to the edit distance of its closest probe."""
        padding = "\0" * self._margin
        symbols = self._fold(
            padding.join(["", *(text.replace("\0", " ") for text in texts), ""])
        )
        boundaries = np.flatnonzero(symbols == _MARGIN)[
            self._margin // 2 :: self._margin
        ]
        results: list[dict[int, int]] = [{} for _ in texts]
        for bands, offsets, n_shared in self._promising_probes(symbols):
            items, bins = np.divmod(bands, _BINS_PER_ITEM)
            positions = bins * self._bin - self._sizes[items] + offsets
            lengths = self._lengths[items]
            text_ids = np.searchsorted(boundaries, positions + lengths // 2) - 1
            _, first, pair_ids = np.unique(
                text_ids * len(self._sizes) + items,
                return_index=True,
                return_inverse=True,
            )
            edits = self._fewest_edits(
                symbols, pair_ids, items, offsets, positions, n_shared
            )
            matches = np.stack([text_ids[first], items[first], edits], axis=1)[
                edits <= self._budgets[items[first]]
            ]
            for text_id, item_id, distance in matches.tolist():
                results[text_id][item_id] = min(
                    distance, results[text_id].get(item_id, distance)
                )
        return results

    def _fold(self, text: str) -> np.ndarray:
        symbols = self._folding.take(code_points(f" {text}"), mode="clip")
        is_space = symbols == _GAP
        return symbols[1:][~(is_space[1:] & is_space[:-1])]

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position along the last axis."""
        n_positions = symbols.shape[-1] - self._q + 1
        hashes = np.zeros((*symbols.shape[:-1], n_positions), np.uint32)
        for shift in range(self._q):
            hashes += symbols[..., shift : shift + n_positions]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _promising_probes(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate probes from `_probes_along` for bands with enough hits, processing hits in bounded chunks."""
        grams = self._gram_in_slot.take(self._slots(symbols))
        positions = np.flatnonzero(grams != 0)
        grams = grams[positions].astype(np.intp)
        entry_starts = self._first_entry[grams]
        counts = self._first_entry[grams + 1] - entry_starts
        chunk_starts = np.flatnonzero(
            np.diff((counts.cumsum() - counts) // _HITS_PER_STEP, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(positions)]):
            # Look ahead far enough to include all hits of any match that starts in this chunk.
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._margin)
            )
            hits = concat_ranges(entry_starts[chunk], counts[chunk])
            hit_bins = (
                self._entries.take(hits) + np.repeat(positions[chunk], counts[chunk])
            ) // self._bin
            bins = np.sort(hit_bins)
            last_required = (
                np.arange(len(bins)) + self._needed[bins // _BINS_PER_ITEM] - 1
            )
            in_band = (
                np.r_[bins, bins[-1] + 2].take(last_required, mode="clip") <= bins + 1
            )
            if in_band.any():
                yield self._probes_along(np.unique(bins[in_band]), hit_bins, hits)

    def _probes_along(
        self, bands: np.ndarray, hit_bins: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band's lower bin, offset and shared q-gram count for each probe with enough q-grams in a band."""
        stride, keys = 2 * self._sizes.max(), []
        for lower_bins in (hit_bins, hit_bins - 1):
            band_indices = np.searchsorted(bands, lower_bins)
            in_band = bands.take(band_indices, mode="clip") == lower_bins
            keys.append(band_indices[in_band] * stride + self._offsets[hits[in_band]])
        grams = np.unique(np.concatenate(keys))
        items = bands[grams // stride] // _BINS_PER_ITEM
        band_starts = grams - grams % stride
        max_gram_offset = self._lengths[items] - self._q

        # A q-gram is a probe's first shared one if the probe starts after the previous q-gram.
        # The probe must also extend to the last required q-gram.
        last_indices = np.arange(len(grams)) + self._needed[items] - 1
        last_required = np.r_[grams, grams[-1] + stride].take(last_indices, mode="clip")
        min_start = np.maximum.reduce(
            [band_starts, np.r_[0, grams[:-1] + 1], last_required - max_gram_offset]
        )
        max_start = np.minimum(
            grams, band_starts + self._sizes[items] - self._lengths[items]
        )
        counts = np.maximum(max_start - min_start + 1, 0)
        probes = concat_ranges(min_start, counts)
        first_indices = np.repeat(np.arange(len(grams)), counts)
        n_shared = (
            np.searchsorted(
                grams, probes + max_gram_offset[first_indices], side="right"
            )
            - first_indices
        )
        return bands[probes // stride], probes % stride, n_shared

    def _fewest_edits(
        self,
        symbols: np.ndarray,
        pair_ids: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        n_shared: np.ndarray,
    ) -> np.ndarray:
        """Return the edit distance of the closest probe for each (text, item) pair.

        The probe with the most shared q-grams is aligned first, followed by any that share enough to improve on it.
        """
        order = np.lexsort((-n_shared, pair_ids))
        best = order[np.diff(pair_ids[order], prepend=-1) > 0]
        lower_bounds = np.maximum((self._lengths[items] - n_shared) // self._q, 0)
        edits = self._budgets[items[best]] + 1
        for candidates in (best, np.delete(np.arange(len(pair_ids)), best)):
            for start in range(0, len(candidates), _PROBES_PER_STEP):
                chunk = candidates[start : start + _PROBES_PER_STEP]
                if len(chunk := chunk[lower_bounds[chunk] < edits[pair_ids[chunk]]]):
                    np.minimum.at(
                        edits,
                        pair_ids[chunk],
                        self._align(
                            symbols, items[chunk], offsets[chunk], positions[chunk]
                        ),
                    )
        return edits

    def _align(
        self,
        symbols: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Compute each probe's minimum edit distance to a substring of the text, within the band at its position."""
        width = self._bin + 2 * self._drift
        lengths = self._lengths[items]
        text = symbols.take(
            positions - self._drift + np.arange(lengths.max() + width)[:, None],
            mode="clip",
        )
        probes = self._symbols.take(
            self._starts[items] + offsets + np.arange(lengths.max())[:, None]
        )
        insertions = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(items)), np.int32)
        edits = np.zeros(len(items), np.int64)
        for row, probe_symbols in enumerate(probes):
            deletions = costs[1:] + 1
            costs += text[row : row + width] != probe_symbols
            np.minimum(costs[:-1], deletions, out=costs[:-1])
            costs = np.minimum.accumulate(costs - insertions) + insertions
            is_last_row = lengths == row + 1
            edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits
