WITH ${customers}
SELECT customer_id_base, own_customer_id AS customer_id, count(*) AS policies
FROM customers
GROUP BY ALL
