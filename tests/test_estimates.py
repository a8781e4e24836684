"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from collections import Counter

from coverbook.plans.estimates import queries
from coverbook.plans.estimates.sketches import QUANTILES
from tests.compare import as_tuples, assert_same_rows, read_rows, run_sql

EXACT_DISTINCT_COUNTS_SQL = """
SELECT ['state_year', 'state', 'year', 'all'][grouping(state, start_year) + 1], state, start_year,
       count(*),
       count(DISTINCT (corrected_name, coalesce(cleaned_new_branch_name, '')))
           FILTER (corrected_name IS NOT NULL),
       count(DISTINCT corrected_chassis_no)
FROM (SELECT *, year(policy_start_date) AS start_year FROM policy_book)
WHERE start_year IS NOT NULL
GROUP BY CUBE (state, start_year)
"""

PREMIUMS_SQL = """
SELECT product_name_2, year(policy_start_date), list(total_premium_payable)
FROM policy_book
WHERE policy_start_date IS NOT NULL
  AND isfinite(total_premium_payable) AND total_premium_payable > 0
GROUP BY ALL
"""


def test_distinct_counts(spark, data_dir):
    exact = as_tuples(run_sql(EXACT_DISTINCT_COUNTS_SQL, data_dir))
    estimated = as_tuples(queries.approx_distinct_customers(spark, data_dir))
    assert_same_rows([row[:4] for row in estimated], [row[:4] for row in exact])
    exact_counts = {row[:3]: row[4:] for row in exact}
    for row in estimated:
        for estimate, exact_count in zip(row[4:], exact_counts[row[:3]]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles(spark, data_dir):
    groups = {row[:2]: row[2] for row in as_tuples(run_sql(PREMIUMS_SQL, data_dir))}
    estimated = as_tuples(queries.approx_premium_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimated], [(*k, len(v)) for k, v in groups.items()]
    )
    for product, year, policy_count, *estimates in estimated:
        premiums = groups[product, year]
        assert estimates == sorted(estimates) and set(estimates) <= set(premiums)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert (
                sum(p < estimate for p in premiums)
                <= (quantile + 0.002) * policy_count + 1
            )
            assert (
                sum(p <= estimate for p in premiums)
                >= (quantile - 0.002) * policy_count - 1
            )


def test_frequent_keys(spark, data_dir):
    policies = read_rows(data_dir, "policy_book")
    columns = (
        "corrected_name",
        "corrected_chassis_no",
        "cleaned_veh_reg_no",
        "policy_no",
    )
    counts = Counter(
        (c, row[c]) for row in policies for c in columns if row[c] is not None
    )
    expected = [
        (*key, n) for key, n in counts.items() if n >= max(5, len(policies) // 500)
    ]
    assert expected
    assert_same_rows(queries.approx_frequent_keys(spark, data_dir), expected)
