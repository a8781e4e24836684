WITH ${chains},
terms AS (
    SELECT first.product_name_2, term_no::INTEGER AS term_no,
           count(*) FILTER (renewed_flag = 1) AS renewed,
           count(*) FILTER (renewed_flag = 2) AS still_open,
           count(*) FILTER (renewed_flag = 0) AS lapsed
    FROM chains JOIN policy_book AS first ON first.row_id = first_row_id
    GROUP BY ALL
)
SELECT *, product(CASE WHEN renewed + lapsed = 0 THEN 1 ELSE renewed / (renewed + lapsed) END)
              OVER (PARTITION BY product_name_2 ORDER BY term_no) AS survival
FROM terms
