"""Pure-Python reference implementations of the fuzzy matching jobs: slow but easy to verify."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from fractions import Fraction
from functools import cache

from tests.compare import read_rows

TERM_COLUMNS = ("policy_start_date", "policy_end_date")
TIE_BREAK_COLUMNS = ("feed", "policy_no", "row_id")
NAME = "cleaned_insured_name"
KEY = "cleaned_chassis_engine_no"
APPEND_COLUMNS = (
    *("feed", "row_id", "policy_no", *TERM_COLUMNS, "cleaned_model", KEY),
    *("corrected_name", "corrected_chassis_no"),
)


@cache
def subsequence_score(left: str | None, right: str | None) -> int:
    if left is None or right is None:
        return 0
    if left == right:
        return 100
    prev_row = [0] * (len(right) + 1)
    for a in left:
        row = [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
        prev_row = row
    return round(Fraction(200 * prev_row[-1], len(left) + len(right)))


def edit_score(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left):
        row = [i + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return round(100 * (1 - Fraction(prev_row[-1], max(len(left), len(right), 1))))


def block_score(left: str, right: str) -> int:
    def count_matches(a: str, b: str) -> int:
        start = size = 0
        for i in range(len(a)):
            while i + size < len(a) and a[i : i + size + 1] in b:
                start, size = i, size + 1
        if not size:
            return 0
        b_start = b.index(a[start : start + size])
        return (
            size
            + count_matches(a[:start], b[:b_start])
            + count_matches(a[start + size :], b[b_start + size :])
        )

    total_length = len(left) + len(right)
    return (
        round(Fraction(200 * count_matches(left, right), total_length))
        if total_length
        else 100
    )


def select_columns(rows: Iterable[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def in_order(rows: Iterable[dict], *columns: str) -> list[dict]:
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in columns]
    )


def groups(rows: Iterable[dict], key: Callable[[dict], Hashable]) -> list[list[dict]]:
    """Group rows by key. Each row with a null key forms its own group."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[object() if key(row) is None else key(row)].append(row)
    return list(grouped.values())


def assign_leaders(
    texts: Iterable[str | None], threshold: int, scorer=subsequence_score
) -> list[str | None]:
    leaders = []
    for text in texts:
        comparable = leaders and leaders[-1] is not None and text is not None
        leaders.append(
            leaders[-1]
            if comparable and scorer(leaders[-1], text) >= threshold
            else text
        )
    return leaders


def union_feeds(base_rows: list[dict], pr_rows: list[dict]) -> list[dict]:
    return [
        row | {"feed": feed}
        for feed, rows in (("base", base_rows), ("pr", pr_rows))
        for row in rows
    ]


def history(data_dir: str) -> list[dict]:
    return union_feeds(
        read_rows(data_dir, "history_base"), read_rows(data_dir, "history_pr")
    )


def with_vehicle_key(history_rows: list[dict], backfill: bool = False) -> list[dict]:
    rows = [dict(row) for row in history_rows if row["cleaned_chassis_no"] != ""]
    for group in (
        groups(rows, lambda row: row["cleaned_veh_reg_no"]) if backfill else ()
    ):
        if group[0]["cleaned_veh_reg_no"] not in ("", "new", "none", "nan"):
            for column in ("cleaned_model", "cleaned_chassis_no", "cleaned_engine_no"):
                values = [row[column] for row in group if row[column] is not None]
                longest = max(
                    values, key=lambda value: (len(value), value), default=None
                )
                for row in group:
                    row[column] = longest
    for row in rows:
        parts = (row["cleaned_chassis_no"], row["cleaned_engine_no"])
        row[KEY] = (
            None if parts == (None, None) else "_".join(part or "" for part in parts)
        )
    return rows


def vehicles(rows: list[dict]) -> list[list[dict]]:
    return groups(
        in_order(rows, *TERM_COLUMNS, *TIE_BREAK_COLUMNS), lambda row: row[KEY]
    )


def correct_names(
    rows: list[dict], threshold: int = 70, scorer=subsequence_score
) -> list[dict]:
    return [
        row
        | {
            "corrected_name": name,
            "name_similarity": subsequence_score(name, row[NAME]),
        }
        for group in vehicles(rows)
        for row, name in zip(
            group, assign_leaders([row[NAME] for row in group], threshold, scorer)
        )
    ]


def correct_chassis(
    rows: list[dict], name_column: str, scorer=subsequence_score
) -> list[dict]:
    corrected = []
    for group in groups(rows, lambda row: row[name_column] or None):
        keys = sorted({row[KEY] for row in group} - {None})
        leader_by_key = dict(zip(keys, assign_leaders(keys, 80, scorer)))
        for row in group:
            leader = leader_by_key.get(row[KEY])
            similarity = subsequence_score(leader, row[KEY])
            correction = {
                "corrected_chassis_no": leader,
                "chassis_similarity": similarity,
            }
            corrected.append(row | correction)
    return corrected


def append(
    history_rows: list[dict], backfill: bool = True, scorer=subsequence_score
) -> tuple[list[dict], list[tuple]]:
    """Return the corrected, deduplicated rows and an audit log of the dropped rows."""
    blank_chassis_rows = [
        row for row in history_rows if row["cleaned_chassis_no"] == ""
    ]
    audit_log = [
        (*row, "chassis no is blank", None, None)
        for row in select_columns(blank_chassis_rows, *APPEND_COLUMNS[:3])
    ]
    rows = correct_chassis(
        correct_names(with_vehicle_key(history_rows, backfill), 70, scorer),
        "corrected_name",
        scorer,
    )
    for key_column, order_by, reason in [
        ("corrected_chassis_no", (KEY, "corrected_name"), "Duplicate chassis"),
        ("policy_no", ("corrected_chassis_no",), "Duplicate policy"),
    ]:
        survivor_by_key, survivors = {}, []
        for row in in_order(rows, *order_by, *TIE_BREAK_COLUMNS):
            survivor = survivor_by_key.setdefault(
                select_columns([row], key_column, *TERM_COLUMNS)[0], row
            )
            if survivor is row or row[key_column] is None:
                survivors.append(row)
            else:
                identifiers = select_columns([row], *APPEND_COLUMNS[:3])[0]
                audit_log.append(
                    (*identifiers, reason, survivor["feed"], survivor["row_id"])
                )
        rows = survivors
    return rows, audit_log


def connected_components(nodes: Iterable, linked_sets: Iterable[Iterable]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(*(component_by_node[node] for node in linked_nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
