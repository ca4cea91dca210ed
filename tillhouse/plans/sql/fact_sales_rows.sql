SELECT transaction_id, customer_id, sales_agent_id, branch_id, product_id,
    list_position([offer_1, offer_2, offer_3, offer_4, offer_5], true)::VARCHAR AS offer,
    units, unit_price,
    (unit_price::DECIMAL(30, 2) * coalesce([0.15, 0.25, 0.35, 0.45, 0.50][offer::INTEGER], 1.00))
        ::DECIMAL(20, 4) AS total_paid_price_after_discount
FROM sales_transactions
