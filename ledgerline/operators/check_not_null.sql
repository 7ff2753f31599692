-- Nulls in each declared NOT NULL column other than the primary keys.
WITH v AS (
    SELECT 'associado.nome' AS subject, count(*) FILTER (WHERE nome IS NULL) AS violations FROM associado
    UNION ALL SELECT 'associado.sobrenome', count(*) FILTER (WHERE sobrenome IS NULL) FROM associado
    UNION ALL SELECT 'conta.tipo', count(*) FILTER (WHERE tipo IS NULL) FROM conta
    UNION ALL SELECT 'conta.data_criacao', count(*) FILTER (WHERE data_criacao IS NULL) FROM conta
    UNION ALL SELECT 'conta.id_associado', count(*) FILTER (WHERE id_associado IS NULL) FROM conta
    UNION ALL SELECT 'cartao.num_cartao', count(*) FILTER (WHERE num_cartao IS NULL) FROM cartao
    UNION ALL SELECT 'cartao.data_criacao', count(*) FILTER (WHERE data_criacao IS NULL) FROM cartao
    UNION ALL SELECT 'cartao.id_conta', count(*) FILTER (WHERE id_conta IS NULL) FROM cartao
    UNION ALL SELECT 'cartao.id_associado', count(*) FILTER (WHERE id_associado IS NULL) FROM cartao
    UNION ALL SELECT 'movimento.vlr_transacao', count(*) FILTER (WHERE vlr_transacao IS NULL) FROM movimento
    UNION ALL SELECT 'movimento.data_movimento', count(*) FILTER (WHERE data_movimento IS NULL) FROM movimento
    UNION ALL SELECT 'movimento.id_cartao', count(*) FILTER (WHERE id_cartao IS NULL) FROM movimento
)
SELECT 'not_null' AS rule, subject, violations, violations = 0 AS passed FROM v
