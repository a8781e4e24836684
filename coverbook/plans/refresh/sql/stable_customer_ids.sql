WITH ${customers}
SELECT customer_id_base,
       (1000000 + row_number() OVER (ORDER BY min(year(loaded_at)), customer_id_base))::VARCHAR
           AS customer_id,
       min(year(loaded_at))::INTEGER AS first_load_year,
       max(year(loaded_at))::INTEGER AS last_load_year,
       count(*) AS policies
FROM customers
GROUP BY customer_id_base
