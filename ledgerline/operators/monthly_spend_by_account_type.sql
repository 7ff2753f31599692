-- Rows and amounts of the flat view per month and account type.
SELECT strftime(m.data_movimento, '%Y-%m') AS mes, c.tipo AS tipo_conta, count(*) AS transactions, CAST(sum(m.vlr_transacao) AS DECIMAL(20, 2)) AS total
FROM movimento m
JOIN cartao ct ON ct.id = m.id_cartao
JOIN conta c ON c.id = ct.id_conta
JOIN associado a ON a.id = ct.id_associado
GROUP BY ALL
