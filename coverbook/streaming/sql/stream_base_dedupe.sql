SELECT policy_number, insured_name, chassis_number, policy_start_date, total_premium_payable,
       diverted_copies
FROM (SELECT *, count(*) - 1 AS diverted_copies FROM stage_base GROUP BY ALL)
