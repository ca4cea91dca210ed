WITH resolved AS (
    SELECT *, unit_price::DECIMAL(30, 2) AS price,
        list_position([offer_1, offer_2, offer_3, offer_4, offer_5], true) AS k
    FROM sales_transactions
)
SELECT transaction_id, k::VARCHAR AS offer, unit_price,
    (price * coalesce([0.15, 0.25, 0.35, 0.45, 0.50][k], 1.00))::DECIMAL(20, 4) AS paid_default,
    (price * coalesce([0.15][k], 1.00))::DECIMAL(20, 4) AS paid_first_only,
    (price * coalesce([0.85, 0.75, 0.65, 0.55, 0.50][k], 1.00))::DECIMAL(20, 4) AS paid_percent_off
FROM resolved
