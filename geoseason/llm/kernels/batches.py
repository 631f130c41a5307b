"""Helpers for slicing and rebatching Arrow data, and for indexing runs of consecutive rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size, which bounds the size of intermediate arrays.
CHUNK_BYTES = 1 << 19


def pieces(texts: pa.Array, max_rows: int = 4096) -> Iterator[slice]:
    """Yield slices of about `CHUNK_BYTES` covering `texts`; a longer text gets its own slice."""
    return iter_bounded_slices(
        pc.binary_length(texts).to_numpy(), CHUNK_BYTES, max_rows
    )


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices covering all rows, each within `max_size` in total or holding a single row."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream so that no group of consecutive rows spans two batches."""
    pending = []
    for batch in batches:
        if last_start := int(group_starts(batch).max(initial=0)):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        if len(batch):
            pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def releasing_memory(
    work: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap `work` to release unused memory to the OS afterwards, as the worker may then sit idle."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to offsets, starting at 0 and ending at their sum."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def tally(
    chunks: Iterable[np.ndarray], most_keys: int = 1_000_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts of integer keys, flushing when about `most_keys` keys are buffered."""

    def merge_counts(partials: list) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partials, strict=True))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    pending = []
    for chunk in chunks:
        pending.append(np.unique(chunk, return_counts=True))
        if sum(len(keys) for keys, _ in pending[1:]) > most_keys // 2:
            pending = [merge_counts(pending)]
            if len(pending[0][0]) > most_keys:
                yield pending.pop()
    if pending:
        yield merge_counts(pending)
