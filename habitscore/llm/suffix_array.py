"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Uses SA-IS induced sorting (Nong, Zhang and Chan, 2009). A suffix is *S-type* if it sorts before the suffix that
follows it and *L-type* otherwise. An S-type suffix directly after an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from habitscore.llm.blocks import counts_to_offsets, run_boundaries, concat_ranges

# Sentinel for an unfilled slot, with all bits set. A narrow dtype keeps more of a shard in the CPU cache.
_PENDING = np.int32(-1)
# Below this many ready suffixes, a plain loop is faster than NumPy calls.
_SMALL_BATCH_THRESHOLD = 32
_MAX_COMPARED = 1 << 20


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type, np.diff(run_ends, prepend=-1)), True)


def _scan(
    order: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Run one induction pass over ``order``, inserting each suffix's predecessor at the head of its bucket.

    Bucket 0 means there is nothing to induce. Suffixes up to the next pending slot are final, so they form one batch.
    """
    slots, buckets, next_free = map(memoryview, (order, predecessor_buckets, heads))
    indices = np.arange(len(order))
    position, batch_size = 0, _SMALL_BATCH_THRESHOLD
    while position < len(order):
        ready = order[position : position + 4 * batch_size]
        if ready[first_pending := ready.argmin()] == _PENDING:
            ready = ready[:first_pending]
        batch_size = max(len(ready), _SMALL_BATCH_THRESHOLD)
        if len(ready) < _SMALL_BATCH_THRESHOLD:
            for suffix in slots[position : position + 4 * _SMALL_BATCH_THRESHOLD]:
                if bucket := buckets[suffix]:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
            position += 4 * _SMALL_BATCH_THRESHOLD
            continue
        position += len(ready)
        targets = predecessor_buckets.take(ready)
        inducing = (targets > 0).nonzero()[0]
        inducing = inducing.take(targets.take(inducing).argsort(kind="stable"))
        targets = targets.take(inducing)
        offsets = indices[: len(inducing)]
        group_bounds = run_boundaries(targets)
        targets = targets.take(group_bounds[:-1])
        counts = group_bounds[1:] - group_bounds[:-1]
        order[(heads.take(targets) - group_bounds[:-1]).repeat(counts) + offsets] = (
            ready.take(inducing) - 1
        )
        heads[targets] += counts


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type suffixes in each bucket."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(
            2 * symbols.astype(np.int32) + is_s_type,
            minlength=2 * int(symbols.max()) + 2,
        )
        self._symbols = symbols
        self._bounds = counts_to_offsets(sizes)[::2]
        self._for_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._larger_before = np.roll(symbols * ~is_s_type, 1)
        self._smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, lms_starts: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of LMS suffixes."""
        size = len(self._symbols)
        buckets = self._symbols.take(lms_starts).astype(np.intp)
        # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first scan must skip.
        order = ~self._for_smaller * _PENDING
        order[
            self._bounds[buckets + 1]
            - np.bincount(buckets).cumsum()[buckets]
            + np.arange(len(lms_starts))
        ] = lms_starts
        _scan(order, self._larger_before, self._bounds[:-1].copy())
        order[1:] |= self._for_smaller[1:] * _PENDING
        reversed_order = order[::-1].copy()
        _scan(reversed_order, self._smaller_before, size - self._bounds[1:])
        return reversed_order[::-1]


def _name_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, so that equal substrings share a name."""
    starts = lms_starts.take(lms_order)
    sizes = np.diff(lms_starts, append=lms_starts[-1]).take(lms_order) + 1
    lms_symbols = symbols.take(concat_ranges(starts, sizes))
    # When adjacent substrings have equal length, their corresponding symbols are that length apart.
    differs = lms_symbols != lms_symbols.take(
        np.arange(len(lms_symbols)) - sizes.repeat(sizes)
    )
    is_new = (sizes[1:] != sizes[:-1]) | np.logical_or.reduceat(
        differs, counts_to_offsets(sizes)[1:-1]
    )
    names = np.empty(len(lms_order), np.min_scalar_type(is_new.sum()))
    names[lms_order] = counts_to_offsets(is_new)
    return names


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols, which must end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)
    order = buckets.induce(
        lms_starts.take(symbols.take(lms_starts).argsort(kind="stable"))
    )
    lms_order = (
        is_lms.cumsum(dtype=np.int32).take(order.compress(is_lms.take(order))) - 1
    )
    names = _name_lms_substrings(symbols, lms_starts, lms_order)
    is_tied = (np.bincount(names) > 1).take(names)
    if is_tied.any():
        # Unique names are already sorted. The recursion needs only those that terminate a run of tied names.
        needs_sort = is_tied | np.roll(is_tied, 1)
        needs_sort[-1] = True
        lms_order[needs_sort.take(lms_order)] = np.flatnonzero(needs_sort).take(
            _sort_suffixes(names.compress(needs_sort))
        )
    return buckets.induce(lms_starts.take(lms_order))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.intp)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the previous suffix in ``order``.

    If the same byte precedes both suffixes, the value is one less than at the previous position. Only the remaining
    (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    symbols = np.append(data.astype(np.int16), np.int16(-1))
    prev_suffix, match_ends = np.zeros((2, size), np.int32)
    prev_suffix[order] = np.append(np.int32(size), order)[:-1]
    prev_symbols = np.roll(symbols, 1)
    pending = np.flatnonzero(prev_symbols[:-1] != prev_symbols.take(prev_suffix))
    prev_starts = prev_suffix.take(pending)
    matched = 0
    while len(pending):
        stride = max(16, min(matched, _MAX_COMPARED // len(pending)))
        windows = sliding_window_view(np.pad(symbols[matched:], (0, stride)), stride)
        differs = windows[pending] != windows[prev_starts]
        first_mismatch = differs.argmax(axis=1)
        match_ends[pending] = pending + matched + first_mismatch
        still_matching = (first_mismatch == 0) & ~differs[:, 0]
        pending = pending.compress(still_matching)
        prev_starts = prev_starts.compress(still_matching)
        matched = matched + stride
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
