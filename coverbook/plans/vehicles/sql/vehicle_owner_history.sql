WITH ordered AS (
    SELECT *, row_number() OVER vehicle AS place,
           corrected_name IS DISTINCT FROM lag(corrected_name) OVER vehicle AS opens
    FROM policy_book
    WHERE corrected_chassis_no IS NOT NULL AND corrected_name IS NOT NULL
      AND policy_start_date IS NOT NULL
    WINDOW vehicle AS (PARTITION BY corrected_chassis_no
                       ORDER BY policy_start_date, policy_end_date, row_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY corrected_chassis_no ORDER BY place)
                  AS spell_no
    FROM ordered
),
spells AS (
    SELECT corrected_chassis_no, spell_no, corrected_name, min(policy_start_date) AS valid_from,
           count(*) AS policies
    FROM numbered
    GROUP BY ALL
)
SELECT corrected_chassis_no, spell_no, corrected_name,
       lag(corrected_name) OVER vehicle AS previous_name,
       valid_from, lead(valid_from) OVER vehicle AS valid_to, policies
FROM spells
WINDOW vehicle AS (PARTITION BY corrected_chassis_no ORDER BY spell_no)
