"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A full suffix array would be several times the corpus size, so this one is sparse and partitioned:

1. Split texts into segments around anchors that identical passages share (see `segments`). Only a
   hash of each anchor's seed is shuffled, and segments with a unique seed are filtered out.
2. Group the bytes of the remaining segments by seed. Within each group, sort the suffixes at the
   anchors using hash comparisons (see `suffix_sort`) to find the repeated windows.
3. Sort groups that are too large for one task in several splits. Divide each split's distinct
   segments into narrower ones, whose windows share more bytes, and regroup by those bytes.

Hashes only determine which segments are compared. Equality is always verified on the raw bytes.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from coverbook.llm.arrays import concat_text_bytes, rebatch_by_key
from coverbook.llm.frames import (
    restore_input_columns,
    stores_result,
    alias_input_columns,
)
from coverbook.llm.segments import (
    Segments,
    find_segments,
    find_repeated_spans,
    seed_size,
)
from coverbook.operators.frames import repartition_for_compute, union_all
from coverbook.operators.hot_groups import salted_join
from coverbook.sources.scratch import materialise

MIN_BYTES = 200
GROUP_SEGMENTS = 4096

# Each regrouping pass divides the number of windows per segment by this factor.
_NARROWING_FACTOR = 12

_KEY = ["id", "check"]
_SEGMENT_SCHEMA = "id long, check int, start int, end int, anchor int"
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text: str = "text",
    doc_id: str = "doc_id",
    group_segments: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Add `removed` (maximal runs of repeated bytes) and `kept` (the other bytes, concatenated).

    Texts are read as UTF-8. A byte is removed if it lies in a substring of `min_bytes` bytes that
    also occurs at another position in any document. All occurrences are removed. A run boundary may
    fall inside a character, so `kept` is binary. Runs have a `start` and an exclusive `end`.

    Null text is treated as empty. Ids may be null or non-unique, and duplicate rows count as
    repeats. `group_segments` limits the size of each sort and doesn't affect the result.
    """
    content = coalesce(col(text).cast("string"), lit("")).cast("binary")
    keyed_df = docs.select(
        *alias_input_columns(docs),
        coalesce(col(doc_id).cast("long"), xxhash64(content)).alias("id"),
        F.hash(content).alias("check"),
        content.alias("content"),
    )
    spans_df = _repeated_spans(
        keyed_df.select(*_KEY, "content"), min_bytes, group_segments
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: int, end: int>>, kept binary"
    )
    # Only send a text to the Python worker if it has spans to remove.
    affected_content = when(col("spans").isNotNull(), col("content"))
    return (
        keyed_df.join(spans_df, _KEY, "left")
        .withColumn("cut", remove_spans_udf(affected_content, "spans"))
        .withColumns(
            {"removed": col("cut.removed"), "kept": coalesce("cut.kept", "content")}
        )
        .select(*restore_input_columns(docs, "removed", "kept"))
    )


@stores_result
def _repeated_spans(texts: DataFrame, window: int, group_segments: int) -> DataFrame:
    """Return the repeated `spans` of each text that has any. Spans may overlap."""
    seeded_df = materialise(_extract_seeded_segments(texts, window))
    span_dfs = [seeded_df.filter(col("seed").isNull())]
    candidates_df = _with_split_counts(
        seeded_df.filter(col("seed").isNotNull()), group_segments
    )
    segments_df = _with_bytes(candidates_df, texts)
    band_width = window - seed_size(window) + 1
    while True:
        compared_df = materialise(_compare_segments(segments_df, window))
        span_dfs.append(compared_df.filter(col("bytes").isNull()))
        unresolved_df = compared_df.filter(col("bytes").isNotNull())
        if unresolved_df.isEmpty():
            break
        band_width = math.ceil(band_width / _NARROWING_FACTOR)
        segments_df = _with_split_counts(
            materialise(_split_by_band(unresolved_df, window, band_width)),
            group_segments,
        )

    spans_df = union_all(df.select(*_KEY, "start", "end") for df in span_dfs)
    return spans_df.groupBy(*_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _extract_seeded_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return all segments with their `seed` hash, which is null for periodic segments."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if blocks := list(
                find_segments(*concat_text_bytes(batch["content"]), window)
            ):
                segments = Segments(*map(np.concatenate, zip(*blocks)))
                rows = _segment_rows(
                    batch, segments.row, segments.start, segments.end, segments.anchor
                )
                yield rows.append_column(
                    "seed", pa.array(segments.seed, mask=segments.is_periodic)
                )

    return texts.mapInArrow(segment_batches, f"{_SEGMENT_SCHEMA}, seed long")


def _with_split_counts(segments_df: DataFrame, group_segments: int) -> DataFrame:
    """Keep segments with a non-unique seed and add `shares`, the seed group's number of splits."""
    seed_counts_df = segments_df.groupBy("seed").count().filter(col("count") > 1)
    splits_df = seed_counts_df.select(
        "seed", ceil(col("count") / group_segments).alias("shares")
    )
    return salted_join(
        segments_df, materialise(splits_df), ["seed"], "inner", [*_KEY, "start"]
    )


def _with_bytes(segments_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's `bytes`, joining each text only once for all of its segments."""
    fields = [name for name in segments_df.columns if name not in _KEY]
    per_text_df = materialise(
        segments_df.groupBy(*_KEY).agg(collect_set(struct(*fields)).alias("own"))
    )

    def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(max_chunksize=256):
                data, offsets = concat_text_bytes(batch["content"])
                row_indices = batch["own"].value_parent_indices().to_numpy()
                segments = pa.RecordBatch.from_struct_array(batch["own"].flatten())
                relative_bounds = (
                    segments[name].to_numpy() for name in ("start", "end")
                )
                absolute_bounds = (
                    (offsets[row_indices] + bound).tolist() for bound in relative_bounds
                )
                segment_bytes = pa.array(
                    [data[a:b].tobytes() for a, b in zip(*absolute_bounds)], pa.binary()
                )
                columns = [
                    *batch.select(_KEY).take(row_indices).columns,
                    *segments.columns,
                    segment_bytes,
                ]
                yield pa.record_batch(columns, [*_KEY, *fields, "bytes"])

    schema = segments_df.select(*_KEY, *fields, lit(b"").alias("bytes")).schema
    return texts.join(per_text_df, _KEY).mapInArrow(slice_batches, schema)


def _compare_segments(segments_df: DataFrame, window: int) -> DataFrame:
    """Return the repeated spans (with null `bytes`) and the distinct segments of split groups."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            start, anchor, group, num_splits = (
                batch[name].to_numpy()
                for name in ("start", "anchor", "group", "shares")
            )
            data, offsets = concat_text_bytes(batch["bytes"])
            span_start, span_end, distinct = find_repeated_spans(
                data, offsets, anchor, group, window
            )
            matched = np.flatnonzero(span_end)
            spans = _segment_rows(
                batch,
                matched,
                (start + span_start)[matched],
                (start + span_end)[matched],
                anchor[matched],
            )
            spans = spans.append_column(
                "bytes", pa.nulls(len(matched), batch["bytes"].type)
            )
            yield spans
            unresolved = batch.select(spans.schema.names).take(
                distinct[num_splits[distinct] > 1]
            )
            yield pa.record_batch(unresolved.columns, schema=spans.schema)

    salt = pmod(xxhash64(*_KEY, "start", "shares"), "shares")
    partitioned_df = repartition_for_compute(
        segments_df.withColumn("group", xxhash64("seed", salt)).drop("seed"), "group"
    )
    sorted_df = partitioned_df.sortWithinPartitions("group")
    return sorted_df.mapInArrow(compare_batches, f"{_SEGMENT_SCHEMA}, bytes binary")


def _split_by_band(segments_df: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split segments into bands of `band_width` by the distance from window start to anchor.

    The new seed is the byte range shared by all windows in a band.
    """

    def get_band_index(lookback: Column) -> Column:
        return floor(lookback / band_width).cast("int")

    anchor = col("anchor")
    last_window = col("end") - col("start") - window
    seed_start = anchor - col("band") * band_width
    first_start = greatest(seed_start - band_width + 1, lit(0))
    last_start = least(seed_start, last_window)
    seed_bytes = substring("bytes", seed_start + 1, window - band_width + 1)
    bands = explode(
        sequence(get_band_index(anchor - last_window), get_band_index(anchor))
    )
    return segments_df.withColumn("band", bands).select(
        *_KEY,
        (col("start") + first_start).alias("start"),
        (col("start") + last_start + window).alias("end"),
        (anchor - first_start).alias("anchor"),
        xxhash64("band", seed_bytes).alias("seed"),
        substring("bytes", first_start + 1, last_start - first_start + window).alias(
            "bytes"
        ),
    )


def _segment_rows(
    batch: pa.RecordBatch, row_indices: np.ndarray, *positions: np.ndarray
) -> pa.RecordBatch:
    columns = [
        *batch.select(_KEY).take(row_indices).columns,
        *(pa.array(p, pa.int32()) for p in positions),
    ]
    return pa.record_batch(columns, [*_KEY, "start", "end", "anchor"])


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's merged spans and its remaining bytes. `kept` is null if it has no spans."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    counts = spans.value_lengths().fill_null(0).to_numpy()
    removed_runs, kept_bytes = [], []
    for content, count, stop in zip(
        contents, counts.tolist(), np.cumsum(counts).tolist()
    ):
        row_slice = slice(stop - count, stop)
        boundaries = [0]
        for start, end in sorted(
            zip(starts[row_slice].tolist(), ends[row_slice].tolist())
        ):
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += start, end
        text, gaps = content.as_py(), zip(boundaries[::2], [*boundaries[1::2], None])
        removed_runs.append(list(zip(boundaries[1::2], boundaries[2::2])))
        kept_bytes.append(b"".join(text[a:b] for a, b in gaps) if count else None)
    columns = pa.array(removed_runs, _RUNS), pa.array(kept_bytes, pa.binary())
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
