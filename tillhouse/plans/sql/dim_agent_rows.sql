SELECT DISTINCT sales_person_id, name AS sales_agent_name,
    CASE WHEN regexp_full_match(
        hire_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
    ) THEN try_cast(trim(hire_date) AS TIMESTAMP) END AS hire_date,
    load_date::TIMESTAMP AS load_date, load_source
FROM sales_agents
