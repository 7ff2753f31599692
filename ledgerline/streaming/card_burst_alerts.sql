WITH purchases AS (
    SELECT DISTINCT lsn, id_cartao, data_movimento AS bought, vlr_transacao
    FROM movimento_cdc
    WHERE op = 'I' AND vlr_transacao > 0 AND id_cartao IS NOT NULL AND data_movimento IS NOT NULL
), marked AS (
    SELECT *, coalesce(bought - lag(bought) OVER card > INTERVAL 30 MINUTE, TRUE) AS begins
    FROM purchases
    WINDOW card AS (PARTITION BY id_cartao ORDER BY bought, lsn)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY id_cartao ORDER BY bought, lsn) AS burst
    FROM marked
)
SELECT id_cartao, min(bought) AS started, max(bought) AS ended, count(*) AS purchases, sum(vlr_transacao)::DECIMAL(20, 2) AS total
FROM numbered
GROUP BY id_cartao, burst
HAVING count(*) >= 3
