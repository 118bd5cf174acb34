-- Customers whose region is not their state's.
SELECT customer_id, primary_state, customer.region AS customer_region, state.region AS location_region
FROM customer_master AS customer LEFT JOIN location_master AS state ON state_code = primary_state
WHERE customer.region IS DISTINCT FROM state.region
