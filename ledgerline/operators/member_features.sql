-- Cards and spending of every member before 2026.
WITH held AS (
    SELECT id_associado, count(*) AS cards FROM cartao WHERE data_criacao < TIMESTAMP '2026-01-01' GROUP BY id_associado
), holders AS (
    SELECT DISTINCT id, id_associado FROM cartao WHERE id_conta IN (SELECT id FROM conta)
), spent AS (
    SELECT
        h.id_associado, count(*) AS transactions, CAST(sum(m.vlr_transacao) AS DECIMAL(20, 2)) AS total,
        count(DISTINCT date_trunc('month', m.data_movimento)) AS active_months, max(m.data_movimento) AS last_movimento
    FROM movimento m JOIN holders h ON h.id = m.id_cartao
    WHERE m.data_movimento < TIMESTAMP '2026-01-01'
    GROUP BY h.id_associado
)
SELECT a.id AS id_associado, a.idade, coalesce(held.cards, 0) AS cards, coalesce(s.transactions, 0) AS transactions, s.total, coalesce(s.active_months, 0) AS active_months, s.last_movimento
FROM associado a
LEFT JOIN held ON held.id_associado = a.id
LEFT JOIN spent s ON s.id_associado = a.id
