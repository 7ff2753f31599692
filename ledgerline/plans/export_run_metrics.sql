-- Rows read per table, rows written, and transactions dropped or multiplied by the joins.
WITH paths AS (
    SELECT ct.id AS card_id, count(*) AS fanout
    FROM cartao ct JOIN conta c ON c.id = ct.id_conta JOIN associado a ON a.id = ct.id_associado
    GROUP BY ct.id
), per_tx AS (
    SELECT coalesce(p.fanout, 0) AS fanout FROM movimento m LEFT JOIN paths p ON p.card_id = m.id_cartao
)
SELECT 'rows_movimento' AS metric, (SELECT count(*) FROM movimento) AS value
UNION ALL SELECT 'rows_cartao', (SELECT count(*) FROM cartao)
UNION ALL SELECT 'rows_conta', (SELECT count(*) FROM conta)
UNION ALL SELECT 'rows_associado', (SELECT count(*) FROM associado)
UNION ALL SELECT 'rows_written', CAST((SELECT sum(fanout) FROM per_tx) AS BIGINT)
UNION ALL SELECT 'transactions_dropped', (SELECT count(*) FROM per_tx WHERE fanout = 0)
UNION ALL SELECT 'transactions_multiplied', (SELECT count(*) FROM per_tx WHERE fanout > 1)
UNION ALL SELECT 'surplus_rows', CAST((SELECT sum(fanout) - count(*) FILTER (WHERE fanout >= 1) FROM per_tx) AS BIGINT)
