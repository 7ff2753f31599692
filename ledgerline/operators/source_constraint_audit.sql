-- Primary keys, foreign keys, NOT NULL columns and text lengths of the source tables as one report.
SELECT * FROM (
WITH per_key AS (
    SELECT 'associado' AS subject, id, count(*) AS n FROM associado GROUP BY id
    UNION ALL SELECT 'conta', id, count(*) FROM conta GROUP BY id
    UNION ALL SELECT 'cartao', id, count(*) FROM cartao GROUP BY id
    UNION ALL SELECT 'movimento', id, count(*) FROM movimento GROUP BY id
), v AS (
    SELECT subject, CAST(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END) AS BIGINT) AS violations
    FROM per_key GROUP BY subject
)
SELECT 'primary_key' AS rule, subject, violations, violations = 0 AS passed FROM v
) UNION ALL SELECT * FROM (
WITH v AS (
    SELECT 'movimento.id_cartao' AS subject, count(*) AS violations FROM movimento m
    WHERE m.id_cartao IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cartao p WHERE p.id = m.id_cartao)
    UNION ALL
    SELECT 'cartao.id_conta', count(*) FROM cartao ct
    WHERE ct.id_conta IS NOT NULL AND NOT EXISTS (SELECT 1 FROM conta p WHERE p.id = ct.id_conta)
    UNION ALL
    SELECT 'cartao.id_associado', count(*) FROM cartao ct
    WHERE ct.id_associado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM associado p WHERE p.id = ct.id_associado)
    UNION ALL
    SELECT 'conta.id_associado', count(*) FROM conta c
    WHERE c.id_associado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM associado p WHERE p.id = c.id_associado)
)
SELECT 'foreign_key' AS rule, subject, violations, violations = 0 AS passed FROM v
) UNION ALL SELECT * FROM (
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
) UNION ALL SELECT * FROM (
WITH v AS (
    SELECT 'associado.nome' AS subject, count(*) FILTER (WHERE length(nome) > 100) AS violations FROM associado
    UNION ALL SELECT 'associado.sobrenome', count(*) FILTER (WHERE length(sobrenome) > 100) FROM associado
    UNION ALL SELECT 'associado.email', count(*) FILTER (WHERE length(email) > 150) FROM associado
    UNION ALL SELECT 'conta.tipo', count(*) FILTER (WHERE length(tipo) > 30) FROM conta
    UNION ALL SELECT 'cartao.nom_impresso', count(*) FILTER (WHERE length(nom_impresso) > 100) FROM cartao
    UNION ALL SELECT 'movimento.des_transacao', count(*) FILTER (WHERE length(des_transacao) > 200) FROM movimento
)
SELECT 'max_length' AS rule, subject, violations, violations = 0 AS passed FROM v
)
