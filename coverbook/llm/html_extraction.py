"""Extract the main text of web pages by classifying blocks with a decision tree.

A page is flattened into text blocks. The tree classifies each by the word counts and link densities
of the block and its two neighbours (Kohlschütter, Fankhauser and Nejdl, 2010), and by its location
in the markup, since advert text and article text can otherwise have identical features.
"""

from collections.abc import Iterable
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from coverbook.llm.decision_tree import Tree, fit_tree, predict
from coverbook.llm.html_blocks import BlockFeatures, extract_blocks
from coverbook.operators.frames import small_table

BLOCK_SEPARATOR = "\n\n"

# In the examples file, a delimiter line separates pages and a pilcrow prefixes each main text block.
_PAGE_SEPARATOR = "\n<!-- next page -->\n"
_MAIN_MARK = "¶"


def example_pages(spark: SparkSession) -> DataFrame:
    """Load a small labelled set of synthetic pages in common layouts, as `html` and main `text`."""
    source = (
        resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    rows = []
    for page in source.split(_PAGE_SEPARATOR):
        main_blocks = [
            text[1:] for text, _ in extract_blocks(page) if text.startswith(_MAIN_MARK)
        ]
        rows.append((page.replace(_MAIN_MARK, ""), BLOCK_SEPARATOR.join(main_blocks)))
    return small_table(spark, rows, "html string, text string")


def fit_block_tree(labelled: DataFrame, max_pages: int = 2_000, depth: int = 8) -> Tree:
    """Train the block classifier on at most `max_pages` rows of `html` and its main `text`."""
    pages = labelled.select("html", "text").dropna().orderBy(xxhash64("html"), "text")
    features, labels = [], []
    for page, text in pages.take(max_pages):
        main_blocks = set(text.split(BLOCK_SEPARATOR))
        for block, block_features in extract_blocks(page):
            features.append(block_features)
            labels.append(block in main_blocks)
    matrix = np.array(features, float).reshape(-1, len(BlockFeatures._fields))
    return fit_tree(matrix, np.array(labels, bool), depth)


def with_main_text(pages: DataFrame, tree: Tree, html_col: str = "html") -> DataFrame:
    """Add `text`: the blocks classified as main text, in page order, separated by blank lines.

    A null page, or one without main text, gives an empty string. Malformed and truncated markup is
    parsed on a best-effort basis. Rows are processed independently, with no shuffle or deduplication.
    """

    def iter_main_blocks(page: str) -> Iterable[str]:
        return (
            text for text, features in extract_blocks(page) if predict(tree, features)
        )

    @arrow_udf("string")
    def extract_main_text(batch: pa.Array) -> pa.Array:
        texts = (
            BLOCK_SEPARATOR.join(iter_main_blocks(page.as_py() or "")) for page in batch
        )
        return pa.array(texts, pa.string(), size=len(batch))

    return pages.withColumn("text", extract_main_text(col(html_col).cast("string")))
