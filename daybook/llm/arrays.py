"""NumPy steps that several operators take inside their tasks."""

from collections.abc import Callable

import numpy as np

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the public SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Summarise every ``length`` consecutive values by combining two overlapping shorter runs."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values."""
    return splitmix64(sliding_reduce(values.astype(np.uint64), length, _combine_hashes))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    stirred = (left + 1) * GOLDEN_RATIO_64
    return (stirred ^ (stirred >> 32)) + right


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where parts of these sizes begin when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray | list[int]) -> np.ndarray:
    """For parts of these sizes laid end to end, the part that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ..., start + size - 1``, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for every row that differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the size of every maximal run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
