-- Per source table: rows whose id is null or occurs in more than one row.
WITH per_key AS (
    SELECT 'associado' AS subject, id, count(*) AS n FROM associado GROUP BY id
    UNION ALL SELECT 'conta', id, count(*) FROM conta GROUP BY id
    UNION ALL SELECT 'cartao', id, count(*) FROM cartao GROUP BY id
    UNION ALL SELECT 'movimento', id, count(*) FROM movimento GROUP BY id
), v AS (
    SELECT subject, CAST(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END) AS BIGINT) AS violations
    FROM per_key GROUP BY subject
)
SELECT 'primary_key' AS rule, subject, violations, violations = 0 AS passed FROM v
