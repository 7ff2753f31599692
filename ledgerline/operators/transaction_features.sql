-- Every transaction with what its card had done strictly before it.
WITH earlier AS (
    SELECT
        *, count(*) OVER day AS in_day, count(*) OVER month AS in_month,
        sum(vlr_transacao) OVER month AS total, max(data_movimento) OVER past AS latest,
        min(data_movimento) OVER (PARTITION BY id_cartao, des_transacao) AS first_here
    FROM movimento
    WHERE id_cartao IS NOT NULL AND data_movimento IS NOT NULL
    WINDOW
        day AS (PARTITION BY id_cartao ORDER BY data_movimento RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
        month AS (PARTITION BY id_cartao ORDER BY data_movimento RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
        past AS (PARTITION BY id_cartao ORDER BY data_movimento RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT
    id, id_cartao, data_movimento, vlr_transacao, in_day AS count_24h, in_month AS count_30d,
    CAST(total AS DECIMAL(20, 2)) AS total_30d, latest AS last_movimento, data_movimento = first_here AS new_merchant
FROM earlier
UNION ALL
SELECT id, id_cartao, data_movimento, vlr_transacao, 0, 0, NULL, NULL, TRUE
FROM movimento
WHERE id_cartao IS NULL OR data_movimento IS NULL
