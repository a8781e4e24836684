"""Customer register with IDs that remain stable across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from coverbook.columns import (
    CUSTOMER_ID,
    CUSTOMER_KEY,
    CORRECTED_NAME,
    LOADED_AT,
    ROW_ID,
)
from coverbook.functions.keys import customer_key
from coverbook.operators.frames import small_table
from coverbook.operators.numbering import number_rows
from coverbook.plans.customers.identity import FIRST_CUSTOMER_ID
from coverbook.sources.scratch import materialise, materialise_partitions, scratch_scope
from coverbook.sources.versioned import Area

_SCHEMA = f"""
    {CUSTOMER_KEY} string, {CUSTOMER_ID} string, first_load_year int, last_load_year int,
    policies bigint
"""


class CustomerRegister:
    """Stores each customer's ID, first and last load year, and policy count."""

    def __init__(self, area: Area):
        self.table = area.table("customer_register", key=[CUSTOMER_KEY])
        self._entered = area.table("registered_policies", lookup=[ROW_ID])
        if not self.table.exists():
            self.table.replace(small_table(area.spark, [], _SCHEMA))

    @scratch_scope()
    def enter(self, policies: DataFrame) -> None:
        """Register policies with new row IDs, as one load per `loaded_at` year, oldest first.

        A year can be replayed in full or in part. Entries for all years are computed with a single
        sort, then committed year by year. Row IDs are written first with their load label, and
        only count as registered once that label is committed to the register.
        """
        new_policies = policies.filter(isnotnull(CORRECTED_NAME))
        if self._entered.exists():
            recorded = self._entered.read_matching(new_policies, [ROW_ID])
            committed = recorded.filter(col("load").isin(self.table.labels()))
            new_policies = materialise(
                new_policies.join(committed, ROW_ID, "left_anti")
            )
            if new_policies.isEmpty():
                return
        batch_label = f"delivery-{len(self._entered.labels()) + 1}"
        year = F.year(LOADED_AT)
        load_label = concat_ws("-", lit(batch_label), year).alias("load")
        self._entered.append(new_policies.select(ROW_ID, load_label), batch_label)

        customers = (
            new_policies.groupBy(customer_key().alias(CUSTOMER_KEY), year.alias("year"))
            .agg(count("*").alias("arrived"))
            .groupBy(CUSTOMER_KEY)
            .agg(sort_array(collect_list(struct("year", "arrived"))).alias("loads"))
        )
        snapshots = _build_entry_snapshots(self._identify(customers))
        for load_year, snapshot in materialise_partitions(
            snapshots, col("year")
        ).items():
            self.table.merge(snapshot.drop("year"), f"{batch_label}-{load_year}")

    def _identify(self, customers: DataFrame) -> DataFrame:
        """Join to the register and assign new customers the next IDs, by first load then key."""
        max_id_df = self.table.read_with_superseded().agg(
            F.max(col(CUSTOMER_ID).cast("bigint"))
        )
        last_id = max_id_df.first()[0] or FIRST_CUSTOMER_ID - 1
        joined = customers.join(self.table.read(near=customers), CUSTOMER_KEY, "left")
        new_customers_first = [
            isnotnull(CUSTOMER_ID),
            col("loads")[0]["year"],
            CUSTOMER_KEY,
        ]
        numbered = number_rows(
            joined, new_customers_first, "next_id", first=last_id + 1
        )
        next_id = col("next_id").cast("string")
        return numbered.withColumn(CUSTOMER_ID, coalesce(CUSTOMER_ID, next_id))


def _build_entry_snapshots(customers: DataFrame) -> DataFrame:
    """Build each customer's cumulative register entry as of each load.

    The `loads` array has at most one element per calendar year.
    """
    loads = customers.select("*", posexplode("loads").alias("earlier", "load"))
    counts_to_date = F.slice("loads.arrived", 1, col("earlier") + 1)
    return loads.select(
        CUSTOMER_KEY,
        CUSTOMER_ID,
        least("first_load_year", col("loads")[0]["year"]).alias("first_load_year"),
        greatest("last_load_year", "load.year").alias("last_load_year"),
        aggregate(counts_to_date, zeroifnull("policies"), lambda acc, x: acc + x).alias(
            "policies"
        ),
        "load.year",
    )
