-- The transaction table with the change feed applied: per id the highest-lsn change decides.
WITH latest AS (
    SELECT DISTINCT id, op, vlr_transacao, des_transacao, data_movimento, id_cartao FROM (
        SELECT *, max(lsn) OVER (PARTITION BY id) AS newest FROM movimento_cdc WHERE op IN ('I', 'U', 'D')
    ) WHERE lsn = newest
)
SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao FROM movimento m
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = m.id)
UNION ALL
SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao FROM latest WHERE op <> 'D'
