SELECT dimension, key_id, count(DISTINCT attributes) AS versions,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM (
    SELECT 'product' AS dimension, product_id AS key_id,
        [product_name, product_category] AS attributes, load_date
    FROM sales_transactions
    UNION ALL
    SELECT 'customer', customer_id, [customer_fname, cusomter_lname, cusomter_email], load_date
    FROM sales_transactions
    UNION ALL
    SELECT 'branch', branch_id, [location, establish_date, class], load_date FROM branches
    UNION ALL
    SELECT 'agent', sales_person_id, [name, hire_date], load_date FROM sales_agents
)
WHERE key_id IS NOT NULL
GROUP BY dimension, key_id
HAVING versions > 1
