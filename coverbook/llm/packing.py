"""Packing tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece. A subset-sum table, stored as an integer
bitset, finds the combination of other lengths that fills it best, and those pieces are removed.

Pieces are hash-partitioned into batches that are packed independently. Each batch approximates the
length distribution of the corpus, so batching costs about one partially filled sequence per batch.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from coverbook.llm.arrays import bounded_slices, sizes_to_offsets, concat_ranges
from coverbook.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    with_hot_key_salt,
)
from coverbook.llm.tokenising import Encoder
from coverbook.operators.frames import repartition_for_compute
from coverbook.sources.scratch import materialise, row_count

CAPACITY = 4096
PIECES_PER_BATCH = 32_768

_ENCODE_BATCH_SIZE = 3 << 20


def tokenise_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 1
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (little-endian uint32). A null or empty text yields one piece containing only
    `eos_id`. Duplicate rows and rows with a null id count as separate documents.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoded word cache.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_file), {})
    )

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*encoder_broadcast.value)
        for batch in batches:
            byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in bounded_slices(byte_lengths, _ENCODE_BATCH_SIZE):
                token_ids, token_counts = encoder.encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
                yield _pieces(
                    batch["doc_id"][row_slice], token_ids, token_counts + 1, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenise, schema)


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(token_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(4 * lengths).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * capacity,
        "length": lengths,
        "token_ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
    }
    return pa.record_batch(columns)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, lot_pieces: int = PIECES_PER_BATCH
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` and a `length`.

    Every row gets a unique position, and each sequence is filled contiguously from offset 0. Lengths
    must be between 1 and `capacity`. Pieces of equal length are assigned in id order. `lot_pieces`
    is the target batch size, and heavily duplicated rows are salted across batches to avoid skew.
    """
    keys = ["length", "doc_id", "piece"]
    indexed = pieces.select(
        *alias_input_columns(pieces), *keys, monotonically_increasing_id().alias("row")
    )
    materialised = materialise(indexed)
    lengths = materialised.select("row", *keys)
    n_batches = max(1, math.ceil(row_count(lengths) / lot_pieces))

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(key, "ascending") for key in (*keys, "row")])
        bins, offsets = assign_bins(batch["length"].to_numpy(), capacity)
        sequence_ids = bins * n_batches + batch["lot"][0].as_py()
        return pa.table(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    batch_id = pmod(
        xxhash64(coalesce("doc_id", "row"), "piece", "copy_no"), lit(n_batches)
    )
    batched = with_hot_key_salt(lengths, ["doc_id", "piece"]).select(
        "row", *keys, batch_id.alias("lot")
    )
    assignments = (
        repartition_for_compute(batched, "lot")
        .groupBy("lot")
        .applyInArrow(pack_batch, "row long, sequence_id long, offset long")
    )
    return materialised.join(assignments, "row").select(
        *restore_input_columns(pieces, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `token_ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset within it. `lengths` must be sorted in ascending order."""
    if not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"the length of a piece must lie from 1 to {capacity}")
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    next_index = np.searchsorted(lengths, np.arange(capacity + 1)).tolist()
    for bin_id, bin_lengths in enumerate(
        minimum_slack_bins(lengths.tolist(), capacity)
    ):
        offset = 0
        for length in bin_lengths:
            bins[next_index[length]], offsets[next_index[length]] = bin_id, offset
            next_index[length] += 1
            offset += length
    return bins, offsets


def minimum_slack_bins(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, reusing a combination while enough pieces remain."""
    length_counts = Counter(lengths)
    available = sorted(length_counts)
    while available:
        longest = available[-1]
        length_counts[longest] -= 1
        bin_lengths = [
            longest,
            *_best_fit_combination(available, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        required_counts = Counter(bin_lengths)
        n_bins = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= n_bins * count
            if not length_counts[length]:
                available.pop(bisect_right(available, length) - 1)
        yield from [bin_lengths] * n_bins


def _best_fit_combination(
    available: list[int], length_counts: Counter, capacity: int
) -> list[int]:
    """Return the lengths that best fill `capacity`, preferring long ones to save short ones for later.

    Bit s of `slack_bitset` is set if some combination leaves exactly s of the capacity unused.
    """
    slack_bitset, steps = 1 << capacity, []
    for index in reversed(range(bisect_right(available, capacity))):
        length = available[index]
        for _ in range(min(length_counts[length], capacity // length)):
            steps.append((length, slack_bitset))
            slack_bitset |= slack_bitset >> length
        if slack_bitset & 1:
            break

    selected = []
    slack_bit = slack_bitset & -slack_bitset
    for length, prev_bitset in reversed(steps):
        if not prev_bitset & slack_bit:
            selected.append(length)
            slack_bit <<= length
    return selected[::-1]
