SELECT DISTINCT branch_id, location,
    CASE WHEN regexp_full_match(
        establish_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
    ) THEN try_cast(trim(establish_date) AS TIMESTAMP) END AS establish_date,
    class, load_date::TIMESTAMP AS load_date, load_source
FROM branches
