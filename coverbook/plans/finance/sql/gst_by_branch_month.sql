WITH trimmed AS (SELECT *, ${trimmed: month_text} AS written FROM history_pr),
months AS (
    SELECT cleaned_new_branch_name,
           date_trunc('month', ${booking_date: written})::DATE AS booking_month,
           count(*) AS policies, sum(net_premium) AS net_premium
    FROM trimmed
    WHERE isfinite(trimmed.net_premium)
    GROUP BY ALL
)
SELECT *, 0.18 * net_premium AS gst, net_premium + gst AS total_premium_payable,
       CASE WHEN booking_month IS NOT NULL THEN sum(gst) OVER (
           PARTITION BY cleaned_new_branch_name, year(booking_month) ORDER BY booking_month)
       END AS gst_year_to_date
FROM months
