-- Ids occurring in two or more rows of a table: rows with the id and distinct full rows among them.
WITH per_row AS (
    SELECT 'associado' AS table_name, id, count(*) AS n FROM associado WHERE id IS NOT NULL GROUP BY id, nome, sobrenome, idade, email
    UNION ALL SELECT 'conta', id, count(*) FROM conta WHERE id IS NOT NULL GROUP BY id, tipo, data_criacao, id_associado
    UNION ALL SELECT 'cartao', id, count(*) FROM cartao WHERE id IS NOT NULL GROUP BY id, num_cartao, nom_impresso, data_criacao, id_conta, id_associado
    UNION ALL SELECT 'movimento', id, count(*) FROM movimento WHERE id IS NOT NULL GROUP BY id, vlr_transacao, des_transacao, data_movimento, id_cartao
)
SELECT table_name, id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants
FROM per_row GROUP BY table_name, id HAVING sum(n) > 1
