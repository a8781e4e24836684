"""Temperature-based source mixing, using only DataFrame operations.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 keeps the corpus distribution, and 0 weights all sources equally. Lowering the exponent increases
both the entropy of the weights and the upsampling of small sources, so bisection finds the point
where the entropy reaches its target or the epoch count reaches its limit, whichever comes first.

Each source is then hash-partitioned into blocks. Every epoch reads the blocks in a new order, until
the source's token quota is reached. The number of blocks is about the square root of the row count,
which also limits window partitions to about that many rows, even if one source is the whole corpus.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from coverbook.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    with_hot_key_salt,
)
from coverbook.sources.scratch import materialise, row_count

MIX_COLUMNS = ("n_tokens", "epoch", "block", "position", "weight", "quota", "exponent")

# Each aggregation evaluates a grid of exponents, covering several bisection steps at once.
_GRID_STEPS, _GRID_PASSES = 128, 3


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for a source mix.

    `flattening` sets the target entropy of the weights, from 0 (corpus distribution) to 1
    (uniform). No source is read more than `max_epochs` times. `budget` is the mix size as a multiple
    of the corpus token count. With `grow`, the mix exceeds the budget as far as `max_epochs` allows.
    """

    flattening: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0
    grow: bool = False

    def __post_init__(self):
        if not 0 <= self.flattening <= 1 or self.max_epochs <= 0:
            raise ValueError(
                "flattening must lie between 0 and 1, and max_epochs above 0"
            )
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be above 0, and can't exceed max_epochs")


def estimate_token_count(text: str = "text") -> Column:
    """Estimate the token count without a tokenizer: the word count plus an end-of-document token."""
    return coalesce(regexp_count(col(text).cast("string"), lit(r"\S+")), lit(0)) + 1


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return one row for each time a document is sampled into the mix, with `MIX_COLUMNS` added.

    A source's token `quota` is its `weight` times the budget, and its sample falls short of that by
    less than one document. `position` runs from 0 to 1 within each source, so ordering by it
    interleaves the sources in proportion to their weights. The mix is deterministic given `seed`.

    `tokens` defaults to `estimate_token_count`, and counts that are null or below 1 are treated as
    1. A null source is treated like any other. Duplicate rows and rows with a null id count as
    separate documents, and hot ids are salted across blocks to avoid skew.
    """
    tokens = estimate_token_count() if tokens is None else tokens
    return _sample_to_quotas(docs, target, tokens, source, doc_id, seed).select(
        *restore_input_columns(docs, *MIX_COLUMNS)
    )


def sample_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return the same rows as `mix_sources`, with only the input columns."""
    return _sample_to_quotas(
        docs, target, estimate_token_count(), "source", "doc_id", seed
    ).select(*restore_input_columns(docs))


def _sample_to_quotas(
    docs: DataFrame,
    target: MixTarget,
    tokens: Column,
    source: str,
    doc_id: str,
    seed: int,
) -> DataFrame:
    token_count = greatest(tokens, lit(1)).cast("long")
    counted_docs = docs.select(
        *alias_input_columns(docs),
        struct(col(source).alias("name")).alias("origin"),
        token_count.alias("n_tokens"),
        col(doc_id).alias("id"),
    )
    bucketed_docs = (
        with_hot_key_salt(counted_docs, ["id"])
        .withColumn("draw", xxhash64(lit(seed), "id", "n_tokens", "copy_no"))
        .withColumn("block", pmod("draw", lit(math.isqrt(row_count(counted_docs)) + 1)))
    )

    block_sizes = materialise(
        bucketed_docs.groupBy("origin", "block").agg(F.sum("n_tokens").alias("size"))
    )
    source_sizes = materialise(
        block_sizes.groupBy("origin").agg(F.sum("size").alias("tokens"))
    )
    sampled_blocks = _permute_blocks(
        block_sizes, _with_quotas(source_sizes, target), seed
    )

    block_window = Window.partitionBy("origin", "block").orderBy("draw")
    token_offset = col("spent_before") + col("before_in_block")
    return (
        bucketed_docs.withColumn(
            "before_in_block", _sum_before("n_tokens", block_window)
        )
        .join(sampled_blocks, ["origin", "block"])
        .filter(token_offset + col("n_tokens") <= col("quota"))
        .withColumn("position", token_offset / col("quota"))
    )


def _with_quotas(source_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Add the `exponent`, and each source's `weight` and `quota`."""
    total_tokens = source_sizes.agg(F.sum("tokens")).first()[0]
    if total_tokens is None:
        exponent, normaliser, budget = 1.0, 1.0, 0.0
    else:
        best_mix = _bisect_exponent(source_sizes, target)
        exponent = best_mix.exponent
        normaliser = best_mix.normaliser
        budget = total_tokens * (
            target.max_epochs / best_mix.epochs if target.grow else target.budget
        )
    weight = F.pow("tokens", lit(exponent)) / normaliser
    quota = F.round(weight * float(budget)).cast("long")
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(source_sizes: DataFrame, target: MixTarget) -> Row:
    """Return the mix statistics for the smallest exponent within the entropy and epoch limits."""
    grid = _evaluate_exponents(source_sizes, 0.0, 1.0)
    uniform_entropy = grid[0].entropy
    corpus_entropy = grid[-1].entropy
    target_entropy = corpus_entropy + target.flattening * (
        uniform_entropy - corpus_entropy
    )

    def is_within_limits(mix: Row) -> bool:
        return (
            mix.entropy <= target_entropy
            and mix.epochs * target.budget <= target.max_epochs
        )

    for passes_left in reversed(range(_GRID_PASSES)):
        index = bisect_left(grid, True, hi=_GRID_STEPS, key=is_within_limits)
        if index == 0 or not passes_left:
            return grid[index]
        grid = _evaluate_exponents(
            source_sizes, grid[index - 1].exponent, grid[index].exponent
        )


def _evaluate_exponents(source_sizes: DataFrame, low: float, high: float) -> list[Row]:
    """Compute the weight entropy and maximum epoch count (at budget 1) over a grid of exponents."""
    step = explode(sequence(lit(0), lit(_GRID_STEPS)))
    exponent = low + (high - low) * col("step") / _GRID_STEPS
    raw_weight = F.pow("tokens", "exponent")
    normaliser = F.sum(raw_weight)
    entropy = log(normaliser) - F.sum(raw_weight * log(raw_weight)) / normaliser
    epochs = F.max(raw_weight / col("tokens")) * F.sum("tokens") / normaliser
    mix_stats = (
        source_sizes.select("tokens", step.alias("step"))
        .withColumn("exponent", exponent)
        .groupBy("exponent")
        .agg(
            normaliser.alias("normaliser"),
            entropy.alias("entropy"),
            epochs.alias("epochs"),
        )
    )
    return sorted(mix_stats.collect())


def _permute_blocks(block_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Permute the blocks per epoch, keeping those whose offset `spent_before` is below the quota."""
    last_epoch = floor(greatest(col("quota") - 1, lit(0)) / col("tokens")).cast("int")
    sort_key = xxhash64(lit(seed), "origin", "epoch", "block")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(sort_key, "block")
    token_offset = col("epoch") * col("tokens") + _sum_before("size", epoch_window)
    return (
        block_sizes.join(quotas, "origin")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("spent_before", token_offset)
        .filter(col("spent_before") < col("quota"))
    )


def _sum_before(col_name: str, window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col_name).over(cumulative_window) - col(col_name)
