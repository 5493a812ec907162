"""Approximate passage matching within an edit budget, using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of n characters that matches with at most k edits shares at least
n + 1 - (k + 1) * q of its q-grams with the match, and they lie on k + 1 adjacent diagonals.
Diagonal bands overlap by k, so one band contains them all and the filter has no false negatives
(Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All e-Matches", 2006).

Each item's q-grams are indexed once. Within each band, a passage-sized window slides over every
offset of the item, and only windows with enough hits are aligned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_offsets, portions, concat_ranges, find_runs
from tallyhouse.llm.texts import NormalizedTexts, code_points, gram_hashes

# Minimum number of diagonals between the starts of consecutive bands.
_BAND_STEP = 16
_HITS_AT_ONCE = 500_000
_BANDS_AT_ONCE = 4_096
_CHARS_AT_ONCE = 20
_NO_CHARACTER = np.uint32(0xFFFFFFFF)


def edit_budgets(lengths: np.ndarray, edit_rate: float, q: int) -> np.ndarray:
    """Return the edits allowed per passage at `edit_rate`, capped to leave one q-gram intact."""
    return np.minimum((lengths * edit_rate + 1e-9).astype(np.int64), lengths // q - 1)


def merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping `(text, item, start, end, edits)` rows for each text and item."""
    rows, items, starts, ends, edits = matches[np.lexsort(matches.T[::-1])].T
    group_starts, group_sizes = find_runs(rows << 32 | items)
    group_base = group_starts.repeat(group_sizes) << 32
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (group_base + starts)[1:] > np.maximum.accumulate(group_base + ends)[
        :-1
    ]
    run_starts = np.flatnonzero(is_first)
    merged = np.maximum.reduceat(ends, run_starts), np.minimum.reduceat(
        edits, run_starts
    )
    return np.column_stack(
        [rows[run_starts], items[run_starts], starts[run_starts], *merged]
    )


class PassageIndex:
    """A q-gram index over a bounded block of normalized items, each at least `q` characters long.

    A passage is any `passage_chars` consecutive characters of an item. If the item is shorter,
    or `passage_chars` is not set, the whole item is a single passage.
    """

    def __init__(
        self,
        items: pa.Array,
        edit_rate: float,
        q: int,
        passage_chars: int | None = None,
    ) -> None:
        self.q = q
        self.chars, self.offsets = code_points(items)
        item_lengths = np.diff(self.offsets)
        self.longest_item = int(item_lengths.max())
        self.lengths = np.minimum(item_lengths, passage_chars or self.longest_item)
        self.budgets = edit_budgets(self.lengths, edit_rate, q)
        self.needed_hits = self.lengths + 1 - (self.budgets + 1) * q
        self.step = max(_BAND_STEP, int(self.budgets.max()))
        self.width = self.step + int(self.budgets.max())
        self.reach = int(self.lengths.max()) + self.width

        item_pos = concat_ranges(self.offsets[:-1], item_lengths - q + 1)
        entries = gram_hashes(self.chars, q)[item_pos].astype(np.uint64) << 32
        entries |= item_pos.view(np.uint64)
        entries.sort()
        self.grams = (entries >> 32).astype(np.uint32)
        self.places = entries.astype(np.uint32)
        # Most text q-grams occur in no item; a sparse bitmap rejects them without a binary search.
        self.shift = 32 - min(len(item_pos).bit_length() + 4, 26)
        self.maybe_present = np.zeros(1 << (32 - self.shift), bool)
        self.maybe_present[self.grams >> self.shift] = True

    def search(self, texts: NormalizedTexts) -> np.ndarray:
        """Return the spans that match a passage as `(text, item, start, end, min edits)` rows.

        Spans may still overlap; use `merge_overlaps` to merge them.
        """
        matches = [np.empty((0, 5), np.int64)]
        for candidates, counts in self._candidates(texts):
            for chunk in portions(counts, _BANDS_AT_ONCE):
                rows, items, item_pos, min_starts = (
                    candidates[chunk].repeat(counts[chunk], axis=0).T
                )
                shifts = concat_ranges(0, counts[chunk])
                aligned = self._align(
                    texts, rows, items, item_pos + shifts, min_starts + shifts
                )
                matches.append(merge_overlaps(aligned))
        return np.concatenate(matches)

    def _candidates(
        self, texts: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield runs of consecutive passages with enough hits in one band, and the run lengths.

        Each run is a row of `(text, item, first passage position, earliest start in the text)`.
        """
        # Bands are laid out from the start of each text, so they don't depend on adjacent texts.
        pad_bands = self.longest_item // self.step + 2
        band_offsets = lengths_to_offsets(
            pad_bands + np.diff(texts.offsets) // self.step + 1
        )
        shifts = (band_offsets + pad_bands) * self.step - texts.offsets
        for text_pos, item_pos in self._hits(texts):
            items = self._items_at(item_pos)
            diagonals = (
                text_pos
                - (item_pos - self.offsets[items])
                + shifts[texts.rows_at(text_pos)]
            )
            hits = diagonals // self.step << 32 | item_pos
            in_overlap = diagonals % self.step < self.budgets[items]
            hits = np.sort(np.append(hits, hits[in_overlap] - (1 << 32)))
            # Deduplicate hits within a band, since a match uses each passage q-gram only once.
            run_starts, counts = self._dense_windows(hits[find_runs(hits)[0]])
            bands, item_pos = np.divmod(run_starts, 1 << 32)
            rows = np.searchsorted(band_offsets, bands, "right") - 1
            items = self._items_at(item_pos)
            min_starts = (
                bands * self.step - shifts[rows] + item_pos - self.offsets[items]
            )
            yield np.column_stack([rows, items, item_pos, min_starts]), counts

    def _dense_windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of passages with enough hits, as disjoint `(first, count)` runs.

        Both the sorted `hits` and the returned starts are packed as `band << 32 | item_pos`.
        """
        padded = np.append(
            hits, np.full(self.needed_hits.max(), np.iinfo(np.int64).max)
        )
        # Most hits are too isolated to meet any item's threshold; drop them before the item lookup.
        lookahead = padded[self.needed_hits.min() - 1 :][: len(hits)]
        dense_idx = np.flatnonzero(lookahead - hits < self.reach)
        hits, item_pos = hits[dense_idx], hits[dense_idx] % (1 << 32)
        items = self._items_at(item_pos)
        # A passage must fit in its item and cover a hit plus enough later ones to qualify.
        last_needed = padded[dense_idx + self.needed_hits[items] - 1]
        lengths = self.lengths[items]
        lower = np.maximum(
            last_needed - lengths + self.q, hits - item_pos + self.offsets[items]
        )
        upper = np.minimum(hits, hits - item_pos + self.offsets[items + 1] - lengths)
        lower, upper = lower[lower <= upper], upper[lower <= upper]
        lower[1:] = np.maximum(lower[1:], upper[:-1] + 1)
        counts = upper - lower + 1
        return lower[counts > 0], counts[counts > 0]

    def _items_at(self, item_pos: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, item_pos, "right") - 1

    def _hits(self, texts: NormalizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shared q-grams as `(position in texts, position in items)`; chunks overlap."""
        grams = gram_hashes(texts.chars, self.q)
        text_pos = np.flatnonzero(self.maybe_present.take(grams >> self.shift))
        entry_starts = np.searchsorted(self.grams, grams[text_pos])
        is_indexed = self.grams.take(entry_starts, mode="clip") == grams[text_pos]
        text_pos = text_pos[is_indexed]
        entry_starts = entry_starts[is_indexed]
        counts = np.searchsorted(self.grams, grams[text_pos], "right") - entry_starts
        for chunk in portions(counts, _HITS_AT_ONCE):
            stop = np.searchsorted(text_pos, text_pos[chunk.stop - 1] + self.reach)
            extended = slice(chunk.start, stop)
            item_pos = self.places[
                concat_ranges(entry_starts[extended], counts[extended])
            ]
            yield text_pos[extended].repeat(counts[extended]), item_pos

    def _align(
        self,
        texts: NormalizedTexts,
        rows: np.ndarray,
        items: np.ndarray,
        item_pos: np.ndarray,
        min_starts: np.ndarray,
    ) -> np.ndarray:
        """Run a banded semi-global alignment of the passage at each `item_pos` against its text."""
        lengths = self.lengths[items]
        budgets = self.budgets[items]
        width = self.width
        # Each cell stores edits * width + the alignment's starting diagonal, counted from the
        # last one, so that ties in edit distance resolve to the shortest span.
        diagonals = np.arange(width, dtype=np.min_scalar_type(-self.reach * width))[
            :, None
        ]
        cells = diagonals[::-1].repeat(len(rows), axis=1)
        active = np.arange(len(rows))
        for offset in range(0, lengths.max(), _CHARS_AT_ONCE):
            steps = offset + np.arange(_CHARS_AT_ONCE + width)[:, None]
            pos = min_starts[active] + steps
            in_text = (pos >= texts.offsets[rows[active]]) & (
                pos < texts.offsets[rows[active] + 1]
            )
            text = np.where(in_text, texts.chars.take(pos, mode="clip"), _NO_CHARACTER)
            passage = self.chars.take(item_pos[active] + steps[:-width], mode="clip")
            updated = _advance_bands(
                cells.take(active, axis=1), text, passage, lengths[active] - offset
            )
            cells[:, active] = updated
            # Edit counts never decrease, so prune bands that already exceed their budget.
            active = active[updated.min(axis=0) // width <= budgets[active]]
            if len(active) == 0:
                break

        edits, start_diagonals = np.divmod(cells.min(axis=0), width)
        starts = np.maximum(
            min_starts + width - 1 - start_diagonals, texts.offsets[rows] + 1
        )
        ends = np.minimum(
            min_starts + cells.argmin(axis=0) + lengths, texts.offsets[rows + 1] - 1
        )
        return np.column_stack([rows, items, starts, ends, edits])[edits <= budgets]


def _advance_bands(
    cells: np.ndarray, text: np.ndarray, passage: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Advance each band (a column of `cells`) by up to `remaining` characters of `passage`."""
    width = len(cells)
    edit_cost = cells.dtype.type(width)
    insertion_costs = np.arange(width, dtype=cells.dtype)[:, None] * edit_cost
    for offset, chars in enumerate(passage):
        next_cells = cells + (text[offset : offset + width] != chars) * edit_cost
        np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
        next_cells -= insertion_costs
        # Compute the running minimum by doubling; it is much faster than `np.minimum.accumulate`.
        for shift in (1 << power for power in range((width - 1).bit_length())):
            next_cells[shift:] = np.minimum(next_cells[shift:], next_cells[:-shift])
        next_cells += insertion_costs
        finished = np.flatnonzero(remaining <= offset)
        next_cells[:, finished] = cells[:, finished]
        cells = next_cells
    return cells
