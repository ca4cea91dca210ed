WITH raw AS (
    SELECT 'branches' AS feed, drop_name, branch_id AS id, location AS name,
        establish_date AS since, class
    FROM drop_branches
    UNION ALL
    SELECT 'sales_agents', drop_name, sales_person_id, name, hire_date, NULL FROM drop_agents
), typed AS (
    SELECT feed, try_cast(regexp_extract(drop_name, '[0-9]+$') AS BIGINT) AS drop_no,
        try_cast(regexp_extract(id, '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS BIGINT) AS key_id, name,
        CASE WHEN regexp_full_match(
            since, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
        ) THEN try_cast(trim(since) AS TIMESTAMP) END AS since,
        class
    FROM raw
    WHERE drop_no IS NOT NULL
), steps AS (
    SELECT feed, drop_no AS this, lag(drop_no) OVER (PARTITION BY feed ORDER BY drop_no) AS previous
    FROM (SELECT DISTINCT feed, drop_no FROM typed)
    QUALIFY previous IS NOT NULL
), entries AS (
    SELECT DISTINCT ON (feed, drop_no, key_id) feed, drop_no, key_id, (name, since, class) AS entry
    FROM typed
    WHERE key_id IS NOT NULL
    ORDER BY name NULLS FIRST, since NULLS FIRST, class NULLS FIRST
)
SELECT feed, this AS drop_no, key_id,
    CASE WHEN earlier.entry IS NULL THEN 'added' WHEN later.entry IS NULL THEN 'removed'
        ELSE 'changed' END AS change
FROM (FROM steps JOIN entries USING (feed) WHERE drop_no = this) AS later
FULL JOIN (FROM steps JOIN entries USING (feed) WHERE drop_no = previous) AS earlier
    USING (feed, this, key_id)
WHERE later.entry IS DISTINCT FROM earlier.entry
