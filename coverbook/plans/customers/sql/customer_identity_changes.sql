WITH ${shared_identities}
SELECT row_id, own_customer_id, customer_id, corrected_name,
       corrected_name IS DISTINCT FROM stored_name AS name_changed
FROM shared_identities
WHERE name_changed OR customer_id IS DISTINCT FROM own_customer_id
