"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Phase one groups suffixes by their longest Lyndon prefix, processing groups in descending order.
Phase two visits suffixes in ascending order and moves those whose Lyndon prefix ends at the
current suffix to the front of their groups.

Both phases are sequential, so they are vectorized across independent texts: each array operation
applies the same step to all of them. The work is linear apart from sorting each step's parents.
"""

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    find_runs,
)

_POSITION_MASK = (1 << 32) - 1


def sort_suffixes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each byte string in `data`, as positions in `data`."""
    # Insert a sentinel, smaller than any byte, before each text and after the last one.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    order = _order_within_groups(
        sentinels, *_group_by_lyndon_prefix(symbols, sentinels)
    )
    return order[symbols > 0] - 1 - row_indices(np.diff(offsets))


def _group_by_lyndon_prefix(
    symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's group and Lyndon prefix end, and each group's first slot.

    A group occupies suffix array slots `low` to `high`. Its ID is the offset in `pool` where its
    `entry_counts` entries start. Members that change group leave stale entries, which are skipped.
    """
    size = len(symbols)
    symbol_keys = (
        row_indices(np.diff(sentinels, append=size)) << 9 | symbols
    ) << 32 | np.arange(size)
    symbol_keys.sort()
    group_ids, counts = find_runs(symbol_keys >> 32)
    pool, entry_counts, low, high = np.empty((4, 2 * size), np.int64)
    pool[:size], pool_size = symbol_keys & _POSITION_MASK, size
    entry_counts[group_ids], low[group_ids], high[group_ids] = (
        counts,
        group_ids,
        group_ids + counts,
    )
    group = np.empty(size, np.int64)
    group_by_end = np.empty(size + 1, np.int64)
    group[pool[:size]], group_by_end[group_ids + counts] = (
        group_ids.repeat(counts),
        group_ids,
    )

    # Doubly linked list of the positions in unprocessed groups, in text order. For a member of
    # the highest group, the nearest non-member to its left is its previous smaller suffix.
    prev_pos = np.arange(-1, size - 1)
    next_pos = np.arange(1, size + 1)
    lower_bounds = sentinels[:-1] + 1
    cursors = sentinels[1:]
    while (is_active := cursors > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        current = group_by_end[cursors[is_active]]
        cursors = low[current]
        counts = entry_counts[current]
        members = pool[concat_ranges(current, counts)]
        members = members[group[members] == current.repeat(counts)]

        predecessors = prev_pos[members]
        boundaries = np.ones(len(members) + 1, bool)
        boundaries[1:-1] = predecessors[1:] != members[:-1]
        boundaries = boundaries.nonzero()[0]
        parents = predecessors[boundaries[:-1]]
        successors = next_pos[members[boundaries[1:] - 1]]
        next_pos[parents], prev_pos[successors] = successors, parents

        # Extend each parent's prefix with its children's prefixes. Parents move to new groups at
        # the upper end of their old ones, in ascending order of child count.
        keys = group[parents] << 32 | (boundaries[1:] - boundaries[:-1])
        order = keys.argsort(kind="stable")
        parents, keys = parents[order], keys[order]
        run_starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        high[old_groups] = split_points = high[old_groups] - moved_counts
        is_nonempty = split_points > low[old_groups]
        group_by_end[split_points[is_nonempty]] = old_groups[is_nonempty]

        run_starts, counts = find_runs(keys)
        group_ids = pool_size + run_starts
        slots = concat_ranges(split_points, moved_counts)[run_starts]
        entry_counts[group_ids], low[group_ids], high[group_ids] = (
            counts,
            slots,
            slots + counts,
        )
        group[parents], group_by_end[slots + counts] = (
            group_ids.repeat(counts),
            group_ids,
        )
        pool[pool_size : pool_size + len(parents)] = parents
        pool_size += len(parents)
    return group, next_pos, low


def _order_within_groups(
    sentinels: np.ndarray,
    group: np.ndarray,
    prefix_ends: np.ndarray,
    next_slot: np.ndarray,
) -> np.ndarray:
    """Return the suffix position for each slot. A text's first slot holds its empty suffix."""
    lengths = np.diff(sentinels) - 1
    positions = concat_ranges(sentinels[:-1] + 1, lengths)
    positions_by_end = (
        np.sort(prefix_ends[positions] << 32 | positions) & _POSITION_MASK
    )
    counts = np.bincount(prefix_ends[positions], minlength=len(group))
    starts = lengths_to_offsets(counts)

    order = np.zeros(len(group), np.int64)
    order[sentinels[:-1]] = sentinels[1:]
    length_order = lengths.argsort()
    first_slots = sentinels[length_order]
    finished_counts = np.searchsorted(
        lengths[length_order], np.arange(lengths.max(initial=0)), "right"
    )
    for rank, num_finished in enumerate(finished_counts.tolist()):
        current = order[first_slots[num_finished:] + rank]
        induced = positions_by_end[concat_ranges(starts[current], counts[current])]
        group_ids = group[induced]
        slots = next_slot[group_ids]
        order[slots], next_slot[group_ids] = induced, slots + 1
    return order
