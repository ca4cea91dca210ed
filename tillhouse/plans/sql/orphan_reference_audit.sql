SELECT column_name, orphan_id, count(*) AS sale_count, sum(line_gross)::DOUBLE AS gross
FROM (
    SELECT 'sales_agent_id' AS column_name, sales_agent_id AS orphan_id, line_gross
    FROM sales ANTI JOIN agents USING (sales_agent_id)
    UNION ALL
    SELECT 'branch_id', branch_id, line_gross FROM sales ANTI JOIN branches USING (branch_id)
)
GROUP BY ALL
