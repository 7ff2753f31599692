-- Non-null text values longer than their declared maximum, in code points as stored.
WITH v AS (
    SELECT 'associado.nome' AS subject, count(*) FILTER (WHERE length(nome) > 100) AS violations FROM associado
    UNION ALL SELECT 'associado.sobrenome', count(*) FILTER (WHERE length(sobrenome) > 100) FROM associado
    UNION ALL SELECT 'associado.email', count(*) FILTER (WHERE length(email) > 150) FROM associado
    UNION ALL SELECT 'conta.tipo', count(*) FILTER (WHERE length(tipo) > 30) FROM conta
    UNION ALL SELECT 'cartao.nom_impresso', count(*) FILTER (WHERE length(nom_impresso) > 100) FROM cartao
    UNION ALL SELECT 'movimento.des_transacao', count(*) FILTER (WHERE length(des_transacao) > 200) FROM movimento
)
SELECT 'max_length' AS rule, subject, violations, violations = 0 AS passed FROM v
