SELECT *, null_count > 0 AS has_nulls
FROM (
    SELECT 'sales_transactions' AS feed, 'transaction_id' AS column_name,
        count(*) AS row_count, count(*) - count(transaction_id) AS null_count
    FROM (SELECT DISTINCT * FROM sales_transactions)
    UNION ALL
    SELECT 'branches', 'branch_id', count(*), count(*) - count(branch_id)
    FROM (SELECT DISTINCT * FROM branches)
    UNION ALL
    SELECT 'sales_agents', 'sales_person_id', count(*), count(*) - count(sales_person_id)
    FROM (SELECT DISTINCT * FROM sales_agents)
)
