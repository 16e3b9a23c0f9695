"""Build the suffix array and longest common prefix (LCP) array for a shard of text."""

import numpy as np

from haulhouse.llm.support.arrays import changes
from haulhouse.llm.support.texts import pack_byte_windows

# A sort key packs two ranks and a position into 64 bits.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1

_INITIAL_PREFIX_BYTES = 5


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix positions in byte order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by their leading bytes. Each round sorts only the groups that are
    still tied, by the rank of the suffix `depth` bytes ahead, doubling the sorted prefix length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}.")
    positions = np.arange(size, dtype=np.uint64)
    prefixes = pack_byte_windows(data, ">u8")[:size] >> 8 * (8 - _INITIAL_PREFIX_BYTES)
    keys = (
        prefixes << 3 | np.minimum(size - positions, _INITIAL_PREFIX_BYTES)
    ) << _BITS | positions
    ranks = np.zeros(size + 1, np.uint32)
    depth = _INITIAL_PREFIX_BYTES
    positions = np.arange(1, size + 1, dtype=np.uint32)
    while len(keys):
        keys.sort()
        suffixes = (keys & MAX_SHARD_BYTES).view(np.int64)
        is_group_start = changes(keys >> _BITS)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            positions * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied].astype(np.uint64) << _BITS | ranks[depth:][suffixes]
        keys = keys << _BITS | suffixes.view(np.uint64)
        depth *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks[:size] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array` (Kasai et al., 2001).

    In text order, match end positions never decrease. When a pair of suffixes is the previous pair
    with a shared first byte removed, the match is inherited without a comparison.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_inherited = np.zeros(size, bool)
    consecutive = np.flatnonzero(np.diff(predecessors) == 1)
    is_inherited[consecutive + 1] = data[consecutive] == data[predecessors[consecutive]]

    windows = pack_byte_windows(data)
    match_ends = np.zeros(size, np.int64)
    suffixes = np.flatnonzero(~is_inherited)
    offsets = suffixes
    prev_offsets = predecessors[suffixes]
    while len(suffixes):
        diff_bits = windows[offsets] ^ windows[prev_offsets]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matched_bytes = np.minimum(
            matched_bytes, size - np.maximum(offsets, prev_offsets)
        )
        match_ends[suffixes] = offsets + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        suffixes = suffixes[active]
        offsets = offsets[active] + 8
        prev_offsets = prev_offsets[active] + 8
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
