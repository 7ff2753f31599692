-- Checks of the change feed before it is applied, one row per rule.
WITH per_lsn AS (
    SELECT lsn, count(*) AS n, min(commit_ts) AS first_ts, max(commit_ts) AS last_ts FROM movimento_cdc GROUP BY lsn
), variants AS (
    SELECT lsn, count(*) AS k FROM (SELECT DISTINCT * FROM movimento_cdc) GROUP BY lsn
), ordered AS (
    SELECT *, max(last_ts) OVER (ORDER BY lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts FROM per_lsn
), v AS (
    SELECT 'redelivered' AS rule, CAST(sum(n - 1) AS BIGINT) AS violations FROM per_lsn
    UNION ALL SELECT 'conflicting_lsn', count(*) FROM variants WHERE k > 1
    UNION ALL SELECT 'bad_op', count(*) FROM movimento_cdc WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
    UNION ALL SELECT 'missing_after_image', count(*) FROM movimento_cdc
        WHERE op IN ('I', 'U') AND (vlr_transacao IS NULL OR data_movimento IS NULL OR id_cartao IS NULL)
    UNION ALL SELECT 'delete_with_payload', count(*) FROM movimento_cdc
        WHERE op = 'D' AND (vlr_transacao IS NOT NULL OR des_transacao IS NOT NULL OR data_movimento IS NOT NULL OR id_cartao IS NOT NULL)
    UNION ALL SELECT 'insert_of_existing', count(DISTINCT lsn) FROM movimento_cdc f
        WHERE op = 'I' AND EXISTS (SELECT 1 FROM movimento m WHERE m.id = f.id)
    UNION ALL SELECT 'unknown_target', count(DISTINCT lsn) FROM movimento_cdc f
        WHERE op IN ('U', 'D') AND NOT EXISTS (SELECT 1 FROM movimento m WHERE m.id = f.id)
        AND NOT EXISTS (SELECT 1 FROM movimento_cdc i WHERE i.op = 'I' AND i.id = f.id AND i.lsn < f.lsn)
    UNION ALL SELECT 'commit_order', count(*) FROM ordered WHERE first_ts < prior_ts
)
SELECT rule, 'movimento_cdc' AS subject, violations, violations = 0 AS passed FROM v
