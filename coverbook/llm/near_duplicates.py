"""Near-duplicate grouping by the Jaccard similarity of word shingles, with no false negatives.

Pivots only separate sets that overlap with them, which is rare across a whole corpus. Two lossless
filters therefore build the initial regions for the similarity join in `metric_join`:

1. A set with too many shingles that occur in no other set can't have a match, and is pruned.
2. Similar sets share one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and
   Kaushik, 2006). Each connected component of sets linked by those shingles forms a region.

Identical texts count as one set throughout. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from coverbook.functions.text import trim_ascii
from coverbook.llm.arrays import list_array
from coverbook.llm.frames import (
    restore_input_columns,
    stores_result,
    alias_input_columns,
)
from coverbook.llm.links import COPIES, N_LINKS, with_groups
from coverbook.llm.metric_join import KIND, REGION, SHINGLES, TILE_SETS, join_regions
from coverbook.llm.shingles import shingle_sets
from coverbook.operators.components import COMPONENT, NODE, OTHER, connected_components
from coverbook.operators.dedupe import first_per_key
from coverbook.operators.hot_groups import salted_join
from coverbook.sources.scratch import materialise, cache_row_count


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: the shingle size in `words` and the minimum Jaccard similarity in `percent`.

    `tile_sets` limits the work per task and doesn't affect the result.
    """

    words: int = 5
    percent: int = 80
    tile_sets: int = TILE_SETS

    def spare(self, set_size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return floor(set_size * (100 - self.percent) / 100)


def with_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `n_links`.

    `component_id` is the smallest id in the document's connected component, including its own, and
    `n_links` counts the other rows it matches directly. Null or blank texts match nothing.
    Duplicate rows match like any other identical texts, and null ids are ignored for `component_id`.
    """
    keyed = _with_digest(docs, text, doc_id)
    groups = _group_texts(keyed, similarity)
    return (
        salted_join(
            cache_row_count(keyed, docs.count()), groups, ["digest"], "left", ["id"]
        )
        .fillna(0, ["n_shingles", N_LINKS])
        .withColumn("component_id", coalesce("component_id", "id"))
        .select(*restore_input_columns(docs, "n_shingles", "component_id", N_LINKS))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each group found by `with_duplicate_groups`.

    Rows with null or blank text are singleton groups and are all kept. Other duplicate rows are
    reduced to one.
    """
    keyed = _with_digest(docs, text, doc_id)
    representatives = _group_texts(keyed, similarity).filter("leads")
    deduplicated = _dedupe_by_digest(keyed).join(
        representatives.select("digest"), "digest"
    )
    return deduplicated.unionByName(keyed.filter(isnull("digest"))).select(
        *restore_input_columns(docs)
    )


def _with_digest(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Alias the input columns and add `id`, `content` and `digest` (null if there are no words)."""
    content = col(text).cast("string")
    digest = when(trim_ascii(content) != "", unhex(sha2(content, 256)))
    new_columns = {"id": col(doc_id), "content": content, "digest": digest}
    return docs.select(
        *alias_input_columns(docs),
        *(column.alias(name) for name, column in new_columns.items())
    )


def _dedupe_by_digest(keyed: DataFrame) -> DataFrame:
    return first_per_key(keyed.filter(isnotnull("digest")), ["digest"], ["id"])


@stores_result
def _group_texts(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `n_shingles`, `n_links`, `component_id` and `leads` for each `digest`.

    `leads` flags the representative of each group.
    """
    texts = _distinct_texts(keyed, similarity)
    all_shingles = _shingles("content", similarity.words, 1.0)["hashes"].alias(SHINGLES)
    candidates = _dedupe_by_digest(keyed).join(
        texts.filter(~col("is_lonely")), "digest"
    )
    sets = materialise(candidates.select(NODE, COPIES, "n_shingles", all_shingles))
    prefixes = _prefixes(sets, similarity)
    min_nodes = prefixes.groupBy(KIND).agg(F.min(NODE).alias(OTHER))
    regions = connected_components(
        salted_join(prefixes, min_nodes, [KIND], "inner", [NODE])
    )
    sets_with_region = materialise(
        sets.join(regions.withColumnRenamed(COMPONENT, REGION), NODE)
    )
    links = join_regions(
        sets_with_region, prefixes, similarity.percent, similarity.tile_sets
    )

    sort_key = struct(isnull("id"), "id", "digest")
    nodes = texts.select(NODE, COPIES, "id", "digest", "n_shingles")
    return with_groups(nodes, links, {"leader": F.min(sort_key)}).select(
        "digest",
        "n_shingles",
        N_LINKS,
        col("leader.id").alias("component_id"),
        (col("leader.digest") == col("digest")).alias("leads"),
    )


@stores_result
def _distinct_texts(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per `digest`, with its smallest `id`, `n_shingles` and `is_lonely`.

    `is_lonely` flags texts with too many unique shingles to match any other. It is computed from the
    shingles in a fixed fraction of the hash range, 1.5 times the fraction of a set that a match may
    be missing. The texts themselves are not shuffled.
    """
    shingle_sample = _shingles(
        "content", similarity.words, min(1.0, 1.5 * (1 - similarity.percent / 100))
    )
    sampled_hashes = materialise(
        keyed.select("id", "digest", shingle_sample.alias("probed"))
        .select("id", "digest", col("probed.size").alias("n_shingles"), "probed.hashes")
        .withColumn(NODE, monotonically_increasing_id())
    )
    unique_shingle_counts = (
        sampled_hashes.select(NODE, explode("hashes").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min(NODE).alias(NODE))
        .filter(col("holders") == 1)
        .groupBy(NODE)
        .count()
    )
    return (
        sampled_hashes.filter(isnotnull("digest"))
        .groupBy("digest", "n_shingles")
        .agg(F.min(NODE).alias(NODE), F.min("id").alias("id"), count("*").alias(COPIES))
        .join(unique_shingle_counts, NODE, "left")
        .withColumn(
            "is_lonely", zeroifnull("count") > similarity.spare(col("n_shingles"))
        )
        .drop("count")
    )


def _prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (`NODE`, `KIND`) pairs for each set's rarest shingles, one of which a match must share.

    Shingles with the same document frequency and smallest node sort together and are treated as one
    `KIND`. Shingles unique to a set count towards its prefix length but produce no rows.
    """
    node_shingles = sets.select(NODE, explode(SHINGLES).alias("shingle"))
    frequency_key = struct(
        count("*").alias("holders"), F.min(NODE).alias("first")
    ).alias("kind")
    shared_shingles = materialise(
        node_shingles.groupBy("shingle")
        .agg(frequency_key)
        .filter(col("kind.holders") > 1)
    )
    frequency_window = Window.partitionBy(NODE).orderBy(desc("kind"))
    n_rarer = col("n_shingles") - F.sum("count").over(frequency_window)
    return materialise(
        salted_join(node_shingles, shared_shingles, ["shingle"], "inner", [NODE])
        .groupBy(NODE, "kind")
        .count()
        .join(sets.select(NODE, "n_shingles"), NODE)
        .withColumn("rarer", n_rarer)
        .filter(col("rarer") <= similarity.spare(col("n_shingles")))
        .select(NODE, xxhash64("kind").alias(KIND))
    )


def _shingles(text: str, shingle_size: int, fraction: float) -> Column:
    """Return a text's shingle set `size` and its `hashes` in the lowest `fraction` of the range."""
    max_hash = round(fraction * 2**64) - 2**63 - 1

    @arrow_udf("size long, hashes array<long>")
    def sample_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_size)
        samples = [
            shingles[: np.searchsorted(shingles, max_hash, "right")]
            for shingles in sets
        ]
        hashes = list_array(
            np.concatenate(samples), np.array([len(sample) for sample in samples])
        )
        sizes = pa.array([len(shingles) for shingles in sets], pa.int64())
        return pa.StructArray.from_arrays([sizes, hashes], ["size", "hashes"])

    return sample_shingles(text)
