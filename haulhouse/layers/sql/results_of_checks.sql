-- The result of each of `checks` (check_name, column_name) on the text columns of `checked`.
WITH held AS (
    SELECT column_name, value, count(*) AS holders
    FROM checked UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        CASE WHEN check_name = 'not_null' THEN value IS NULL
             WHEN check_name = 'unique' THEN value IS NOT NULL AND holders > 1
             WHEN column_name = 'material_type' THEN value NOT IN ('ORE', 'WASTE')
             ELSE value NOT IN ('LOADING', 'HAULING', 'DUMPING', 'IDLE') END AS fails
    FROM checks LEFT JOIN held USING (column_name)
)
SELECT
    check_name,
    column_name,
    coalesce(sum(if(check_name = 'not_null', holders, 1)) FILTER (fails), 0)::BIGINT AS failures,
    coalesce(sum(holders) FILTER (fails), 0)::BIGINT AS failing_rows,
    failures = 0 AS passed
FROM judged
GROUP BY check_name, column_name
