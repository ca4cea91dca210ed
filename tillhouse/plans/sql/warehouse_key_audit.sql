WITH used AS (
    SELECT DISTINCT table_name, id
    FROM (
        SELECT transaction_id AS fact_sales, transaction_id AS dim_sales, product_id AS dim_product,
            customer_id AS dim_customer, branch_id AS dim_branch, sales_agent_id AS dim_agent
        FROM sales
    ) UNPIVOT (id FOR table_name IN (COLUMNS(*)))
), kept AS (
    SELECT * FROM used WHERE table_name NOT IN ('dim_branch', 'dim_agent')
    UNION SELECT 'dim_branch', branch_id FROM branches WHERE branch_id IS NOT NULL
    UNION SELECT 'dim_agent', sales_agent_id FROM agents
)
SELECT table_name, count(stored_id) AS stored_keys, 0::BIGINT AS repeated_keys,
    count(used_id) FILTER (stored_id IS NULL) AS missing_keys,
    count(stored_id) FILTER (used_id IS NULL) AS unused_keys
FROM unnest(['fact_sales', 'dim_sales', 'dim_product', 'dim_customer', 'dim_branch', 'dim_agent'])
    AS star (table_name)
LEFT JOIN (
    SELECT table_name, kept.id AS stored_id, used.id AS used_id
    FROM kept FULL JOIN used USING (table_name, id)
) USING (table_name)
GROUP BY table_name
