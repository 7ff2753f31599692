-- Every transaction with the sorted list of source rules it breaks.
WITH dup AS (SELECT id FROM movimento WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
tagged AS (
    SELECT m.*, list_sort(list_filter([
        CASE WHEN m.id IN (SELECT id FROM dup) THEN 'duplicate_id' END,
        CASE WHEN length(m.des_transacao) > 200 THEN 'long_description' END,
        CASE WHEN m.vlr_transacao IS NULL THEN 'null_amount' END,
        CASE WHEN m.id_cartao IS NULL THEN 'null_card' END,
        CASE WHEN m.data_movimento IS NULL THEN 'null_time' END,
        CASE WHEN m.id_cartao IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cartao ct WHERE ct.id = m.id_cartao) THEN 'unknown_card' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM movimento m
)
SELECT id, vlr_transacao, des_transacao, data_movimento, id_cartao, reasons, len(reasons) > 0 AS quarantined FROM tagged
