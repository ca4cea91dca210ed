SELECT branch_id, sale_month,
    (row_number() OVER (
        PARTITION BY branch_id, sale_month ORDER BY sum(paid) DESC, sales_agent_id
    ))::INTEGER AS position,
    sales_agent_id, sales_agent_name, sum(paid)::DOUBLE AS revenue
FROM sales JOIN agents USING (sales_agent_id)
WHERE sale_month IS NOT NULL AND branch_id IS NOT NULL AND unit_price IS NOT NULL
GROUP BY branch_id, sale_month, sales_agent_id, sales_agent_name
QUALIFY position <= 3
