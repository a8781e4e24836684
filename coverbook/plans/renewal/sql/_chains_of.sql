${neighbours: $1, $2},
runs AS (
    SELECT *, count(*) FILTER (NOT renews) OVER (PARTITION BY holding_id ORDER BY place) AS chain_no
    FROM neighbours
),
chains AS (
    SELECT *, row_number() OVER chain AS term_no,
           first_value(row_id) OVER chain AS first_row_id,
           first_value(policy_no) OVER chain AS initial_policy_no
    FROM runs
    WINDOW chain AS (PARTITION BY holding_id, chain_no ORDER BY place)
)
