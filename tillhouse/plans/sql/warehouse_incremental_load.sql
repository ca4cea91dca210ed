WITH batch_sales AS (
    SELECT DISTINCT ON (transaction_id, date_trunc('month', load_date)) *
    FROM deliveries
    WHERE transaction_id IS NOT NULL
    ORDER BY delivery_no
), offers AS (
    SELECT DISTINCT table_name, id, date_trunc('month', load_date)::DATE AS load_month
    FROM (
        SELECT 'fact_sales' AS table_name, transaction_id AS id, load_date FROM batch_sales
        UNION ALL SELECT 'dim_sales', transaction_id, load_date FROM batch_sales
        UNION ALL SELECT 'dim_product', product_id, load_date FROM batch_sales
        UNION ALL SELECT 'dim_customer', customer_id, load_date FROM batch_sales
        UNION ALL SELECT 'dim_branch', branch_id, load_date FROM branches
        UNION ALL SELECT 'dim_agent', sales_person_id, load_date FROM sales_agents
    )
    WHERE id IS NOT NULL
), marked AS (
    SELECT *, load_month = min(load_month) OVER (PARTITION BY table_name, id) AS is_new FROM offers
), grid AS (
    SELECT DISTINCT date_trunc('month', load_date)::DATE AS load_month,
        unnest([
            'fact_sales', 'dim_sales', 'dim_product', 'dim_customer', 'dim_branch', 'dim_agent'
        ]) AS table_name
    FROM (
        SELECT load_date FROM sales_transactions
        UNION SELECT load_date FROM branches
        UNION SELECT load_date FROM sales_agents
    )
), gains AS (
    SELECT load_month, table_name, count(id) AS offered, count(*) FILTER (is_new) AS inserted
    FROM grid LEFT JOIN marked USING (load_month, table_name)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY table_name ORDER BY load_month))::BIGINT AS stored
FROM gains
