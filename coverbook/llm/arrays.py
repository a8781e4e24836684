"""NumPy and Arrow helpers for work inside a task, on pieces of bounded size."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_WHITE_SPACE = re.compile(r"[ \t-\r]")


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the bounds between texts, from 0 to its length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_blocks(
    texts: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The texts in blocks of about `size` characters: each part's row number, and the parts.

    A long text is cut at white space into several parts. Every row has at least one.
    """
    rows, parts, filled = [], [], 0
    for row, scalar in enumerate(texts):
        text, start = scalar.as_py() or "", 0
        while start is not None:
            gap = _WHITE_SPACE.search(text, start + size)
            end = gap.start() if gap else None
            rows.append(row)
            parts.append(text[start:end])
            filled, start = filled + len(parts[-1]) + 1, end
            if filled >= size:
                yield np.array(rows), parts
                rows, parts, filled = [], [], 0
    if parts:
        yield np.array(rows), parts


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`, or that hold a single item."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `key`, so that no group is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start`, ..., `start + size - 1`, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Arrow lists of the given sizes, filled with the values in order."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits, one to one (SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of the bytes, none of them empty, read eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data), "<u8", padded, strides=1)
    counts = (sizes + 7) // 8
    skipped = 8 * concat_ranges(np.zeros_like(counts), counts)
    left = (np.repeat(sizes, counts) - skipped).astype(np.uint64)
    surplus_bits = np.uint64(64) - np.uint64(8) * np.minimum(left, np.uint64(8))
    limbs = eight_bytes[np.repeat(starts, counts) + skipped] << surplus_bits
    return np.add.reduceat(
        splitmix64(limbs ^ splitmix64(left)), sizes_to_offsets(counts)[:-1]
    )
