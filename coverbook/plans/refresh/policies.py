"""Upsert PR feed loads into the processed table, keeping the latest issue of each policy."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, year

from coverbook.columns import LOADED_AT
from coverbook.functions.dates import timestamp_literal
from coverbook.functions.ordering import sort_key
from coverbook.functions.text import quoted
from coverbook.operators.dedupe import first_per_key
from coverbook.plans.cleanse.routing import kept_rows, removed_rows, validate
from coverbook.plans.cleanse.rules import PR_KEY, RAW, CleansingRules, pr_rules
from coverbook.session import run_concurrently
from coverbook.sources.scratch import materialise, materialise_partitions, scratch_scope
from coverbook.sources.versioned import Area

FIRST_LOAD, LAST_LOAD = "first_load", "last_load"
INITIAL_LOAD = "initial"


class PolicyStore:
    """Stores the latest issue of each PR policy and quarantines invalid rows from every load.

    Each policy records the load that inserted it and the load that last wrote it.
    """

    def __init__(self, area: Area):
        self.policies = area.table("processed_pr", key=PR_KEY)
        self.quarantine = area.table("invalid_pr")

    @scratch_scope()
    def merge_load(self, raw: DataFrame, label: str) -> None:
        """Validate and upsert a load of raw rows, ignoring late-arriving older issues."""
        rules = pr_rules(raw)
        self._merge(materialise(validate(raw, rules)), rules, label)

    @scratch_scope()
    def merge_by_quarter(self, raw: DataFrame, since: datetime) -> None:
        """Store rows loaded before `since` as the initial load, then upsert each later quarter.

        A period can be replayed in full or in part; only its new rows have any effect.
        """
        rules = pr_rules(raw)
        validated = validate(raw, rules)
        loaded_at = col(RAW)[LOADED_AT]
        quarter = year(loaded_at) * 10 + F.quarter(loaded_at)
        load_no = when(loaded_at < timestamp_literal(since), 0).otherwise(quarter)
        loads = materialise_partitions(validated, load_no)
        self._merge_period(loads.pop(0, validated.limit(0)), rules, INITIAL_LOAD)
        for year_quarter, load in loads.items():
            self._merge_period(load, rules, "{}-Q{}".format(*divmod(year_quarter, 10)))

    def _merge_period(
        self, validated: DataFrame, rules: CleansingRules, period: str
    ) -> None:
        labels = [*self.policies.labels(), *self.quarantine.labels()]
        if period not in labels:
            self._merge(validated, rules, period)
            return

        label = f"{period}-late-{len(labels)}"
        upserts = materialise(self._winners(validated, rules, period))
        if not (self.policies.exists() and upserts.isEmpty()):
            self.policies.merge(upserts, label)
        invalid = removed_rows(validated)
        if self.quarantine.exists():
            invalid = materialise(_exclude_quarantined(self.quarantine.read(), invalid))
        if not (self.quarantine.exists() and invalid.isEmpty()):
            self.quarantine.append(invalid, label)

    def _merge(self, validated: DataFrame, rules: CleansingRules, label: str) -> None:
        run_concurrently(
            validated.sparkSession,
            [
                lambda: self.policies.merge(
                    self._winners(validated, rules, label), label
                ),
                lambda: self.quarantine.append(removed_rows(validated), label),
            ],
        )

    def _winners(
        self, validated: DataFrame, rules: CleansingRules, label: str
    ) -> DataFrame:
        """Deduplicate the load by policy and return rows that are new or outrank the stored row."""
        valid = kept_rows(validated, rules)
        order = [*rules.preference, LOADED_AT, struct(*map(quoted, valid.columns))]
        deduped = first_per_key(valid, PR_KEY, order).withColumn(LAST_LOAD, lit(label))
        if not self.policies.exists():
            return deduped.withColumn(FIRST_LOAD, lit(label))

        rank = sort_key(order)
        stored = self.policies.read_matching(valid.select(*PR_KEY).distinct(), PR_KEY)
        return (
            deduped.join(
                stored.select(*PR_KEY, FIRST_LOAD, rank.alias("_rank")),
                list(PR_KEY),
                "left",
            )
            .filter(isnull("_rank") | (rank < col("_rank")))
            .withColumn(FIRST_LOAD, coalesce(FIRST_LOAD, lit(label)))
            .drop("_rank")
        )


def _exclude_quarantined(quarantined: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return the invalid rows not yet quarantined, as a multiset difference.

    The load time filter lets the scan skip files from other periods.
    """
    min_time, max_time = (
        invalid.select(agg_fn(LOADED_AT)).scalar() for agg_fn in (F.min, F.max)
    )
    in_range = quarantined.filter(col(LOADED_AT).between(min_time, max_time))
    aligned = invalid.limit(0).unionByName(in_range, allowMissingColumns=True)
    return invalid.exceptAll(aligned.select(*map(quoted, invalid.columns)))
