"""Non-recursive, linear-time suffix array construction.

Implements the algorithm from Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction" (2016). The first phase groups suffixes by their longest Lyndon prefix, and the
second sorts the suffixes within each group.

Both phases are sequential within a text, so they are vectorized across texts: each iteration is a
few array operations over the whole batch. The texts are concatenated, and each text's suffix array
occupies the same index range as the text itself. A group's id is its first suffix array index.
"""

import numpy as np

from stallbook.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# Sentinel for "no position". It indexes the extra trailing element of position-indexed arrays.
_NONE = -1


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``."""
    offsets = lengths_to_offsets(lengths[lengths > 0])
    groups = _SuffixGroups(data, offsets)
    previous_smaller = _group_by_lyndon_prefix(groups, offsets)
    return _emit_in_order(groups.of, previous_smaller, offsets)


class _SuffixGroups:
    """Ordered groups of suffixes that share a prefix, initially their first byte.

    A group's member list is written once, in position order, when the group is created. Suffixes
    that move to another group leave stale entries, which are filtered out using ``of``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        self.of = np.empty(n, np.intp)
        self._end, self._ending_at = np.empty((2, n + 1), np.intp)
        self._list_start, self._list_length = np.empty((2, n), np.intp)
        self._lists = np.empty(2 * n, np.intp)
        self._listed = 0
        text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        keys = np.sort((text_idx << 8 | data) << 32 | np.arange(n))
        starts, sizes = find_runs(keys >> 32)
        self._form(starts, sizes, keys & 0xFFFFFFFF, starts)

    def below(self, indices: np.ndarray) -> np.ndarray:
        """Return the groups that end immediately before the given suffix array indices."""
        return self._ending_at[indices]

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffix positions in each given group, in ascending order."""
        lengths = self._list_length[group_ids]
        candidates = self._lists[concat_ranges(self._list_start[group_ids], lengths)]
        return candidates[self.of[candidates] == group_ids.repeat(lengths)]

    def promote(self, positions: np.ndarray, levels: np.ndarray) -> None:
        """Split suffixes into new groups directly after their current one, ordered by level."""
        keys = self.of[positions] << 32 | levels
        order = keys.argsort(kind="stable")
        keys, positions = keys[order], positions[order]
        run_starts, sizes = find_runs(keys)
        source_groups = keys[run_starts] >> 32
        first_run, n_runs = find_runs(source_groups)
        last_run = first_run + n_runs - 1
        starts = (
            self._end[source_groups]
            - (run_starts[last_run] + sizes[last_run]).repeat(n_runs)
            + run_starts
        )

        shrunk_idx = first_run[starts[first_run] > source_groups[first_run]]
        self._end[source_groups[shrunk_idx]] = starts[shrunk_idx]
        self._ending_at[starts[shrunk_idx]] = source_groups[shrunk_idx]
        self._form(starts, sizes, positions, run_starts)

    def _form(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        run_starts: np.ndarray,
    ) -> None:
        ends = starts + sizes
        self.of[positions] = starts.repeat(sizes)
        self._end[starts], self._ending_at[ends] = ends, starts
        self._list_start[starts], self._list_length[starts] = (
            self._listed + run_starts,
            sizes,
        )
        self._lists[self._listed : self._listed + len(positions)] = positions
        self._listed += len(positions)


def _left_neighbours(offsets: np.ndarray) -> np.ndarray:
    left = np.arange(-1, offsets[-1])
    left[offsets[:-1]] = _NONE
    return left


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's previous smaller suffix.

    Unprocessed suffixes form a linked list in position order, so the left neighbour of a member of
    the highest group is either another member or its previous smaller suffix. That suffix's prefix
    is extended by the prefixes of the run of members after it, and it moves to a higher group.
    """
    left = _left_neighbours(offsets)
    right = np.arange(1, offsets[-1] + 2)
    right[offsets[1:] - 1] = _NONE
    text_starts, cursors = offsets[:-1], offsets[1:]
    while len(cursors):
        cursors = groups.below(cursors)
        members = groups.members(cursors)
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = left[members[1:]] != members[:-1]
        run_offsets = is_boundary.nonzero()[0]
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        parents = left[members[run_offsets[:-1]]]
        successors = right[members[run_offsets[1:] - 1]]
        left[members] = parents.repeat(run_lengths)
        right[parents], left[successors] = successors, parents
        has_parent = parents != _NONE
        groups.promote(parents[has_parent], run_lengths[has_parent])
        is_active = cursors > text_starts
        text_starts = text_starts[is_active]
        cursors = cursors[is_active]
    return left


def _emit_in_order(
    group_ids: np.ndarray, previous_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scan suffixes in sorted order, inserting those whose Lyndon prefix ends just before each."""
    n, left = offsets[-1], _left_neighbours(offsets)
    suffixes = np.empty(n, np.intp)
    next_free = np.arange(n)
    is_pending = np.arange(n + 1) < n
    cursors = offsets[:-1]
    text_ends = offsets[1:]
    chain = offsets[1:] - 1
    while len(cursors):
        while len(chain := chain[is_pending[chain]]):
            chain_groups = group_ids[chain]
            insert_idx = next_free[chain_groups]
            suffixes[insert_idx], next_free[chain_groups], is_pending[chain] = (
                chain,
                insert_idx + 1,
                False,
            )
            chain = previous_smaller[chain]
        chain = left[suffixes[cursors]]
        cursors = cursors + 1
        is_active = cursors < text_ends
        cursors = cursors[is_active]
        text_ends = text_ends[is_active]
    return suffixes
