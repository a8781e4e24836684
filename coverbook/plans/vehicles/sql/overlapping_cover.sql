WITH covers AS (
    SELECT *, row_number() OVER (PARTITION BY corrected_chassis_no
                                 ORDER BY policy_start_date, policy_end_date, row_id) AS place
    FROM policy_book
    WHERE policy_end_date > policy_start_date
),
overlapping AS (
    SELECT own.*, earlier.row_id AS earlier_row_id, earlier.corrected_name AS earlier_name,
           least(own.policy_end_date, earlier.policy_end_date) AS shared_end
    FROM covers AS own JOIN covers AS earlier USING (corrected_chassis_no)
    WHERE earlier.place < own.place AND own.policy_start_date < earlier.policy_end_date
    QUALIFY row_number() OVER (PARTITION BY own.row_id
                               ORDER BY earlier.policy_end_date DESC, earlier.place) = 1
)
SELECT row_id, corrected_chassis_no, earlier_row_id,
       ${days: policy_start_date, shared_end} AS overlap_days,
       coalesce(corrected_name = earlier_name, false) AS same_name
FROM overlapping
