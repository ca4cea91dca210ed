SELECT DISTINCT * FROM transactions
