WITH flagged AS (
    SELECT *, [offer_1, offer_2, offer_3, offer_4, offer_5] AS flags FROM drop_transactions
)
SELECT drop_name, transaction_id,
    list_min([
        k FOR k IN range(1, 6) IF lower(trim(flags[k], ' ')) IN ('true', 't', 'yes', 'y', '1')
    ])::VARCHAR AS offer_true,
    list_min([k FOR k IN range(1, 6) IF flags[k] <> ''])::VARCHAR AS offer_present,
    list_min([k FOR k IN range(1, 6) IF flags[k] = k::VARCHAR])::VARCHAR AS offer_code
FROM flagged
