"""Hashing and sliding window helpers for NumPy arrays. All hashes are unsigned 64-bit and platform-independent."""

import numpy as np

# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly combining the hashes of shorter windows."""
    hashes, current_width = mix_hash(values), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _GOLDEN
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``np.minimum`` or ``np.maximum``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def section_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the section index of each position below ``offsets[-1]``. Consecutive offsets delimit a section."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def section_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each section between consecutive offsets. Empty sections sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask marking ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes (ignoring ASCII case) for the texts delimited by ``offsets``, and their offsets in words."""
    in_word = ~is_space(data)
    is_word_start = is_run_start(in_word)
    is_word_start[offsets[offsets < len(data)]] = True
    is_word_start &= in_word
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    positions = np.arange(len(word_bytes)) - np.repeat(
        word_offsets[:-1], np.diff(word_offsets)
    )
    return section_sums(
        mix_hash(positions << 8 | word_bytes), word_offsets
    ), np.searchsorted(np.flatnonzero(is_word_start), offsets)
