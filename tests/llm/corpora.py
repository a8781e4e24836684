"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.operators.frames import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "one two",
    "ONE\ttwo ",
    "é😀 ünï cöde ΟΔΟΣ İ",
    "\n\n\0\n",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """id check content spans cut digest node copies block draw origin size row lot length
    score label vector _stowed_0 a.b""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate lines of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeinorstlé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text after `num_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (i, text, "en", (*rest, "web")[0], text and len(text) or 0)
        for i, text, *rest in rows
    ]
    return small_table(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMNS`, each with its own name as its value."""
    return df.select(
        "*", *(lit(n).alias(n) for n in CONFLICTING_COLUMNS if n not in df.columns)
    )


def assert_columns_preserved(rows: list, *excluded: str) -> None:
    """Assert that the columns from `with_conflicting_columns` are unchanged, ignoring `excluded`."""
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in excluded
    )


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Return each row's degree and its connected component's minimum id by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [{j for j in nodes if j != i and is_linked(i, j)} for i in nodes]
    component_ids = {}
    for start in (node for node in nodes if node not in component_ids):
        visited, frontier = {start}, {start}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier)) - visited
        ):
            visited |= frontier
        non_null_ids = [ids[node] for node in visited if ids[node] is not None]
        component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(len(neighbours[node]), component_ids[node]) for node in nodes]
