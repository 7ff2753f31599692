-- Every version of every transaction with the commit times between which it held.
WITH changes AS (
    SELECT DISTINCT ON (lsn) * FROM movimento_cdc WHERE op IN ('I', 'U', 'D')
), spans AS (
    SELECT *, lead(commit_ts) OVER (PARTITION BY id ORDER BY lsn) AS valid_to FROM changes
), firsts AS (
    SELECT id, arg_min(commit_ts, lsn) AS valid_to FROM changes GROUP BY id
)
SELECT m.id, m.vlr_transacao, m.des_transacao, m.data_movimento, m.id_cartao, NULL AS lsn, NULL AS valid_from, f.valid_to
FROM movimento m LEFT JOIN firsts f ON f.id = m.id
UNION ALL
SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao, lsn, commit_ts, valid_to FROM spans WHERE op <> 'D'
