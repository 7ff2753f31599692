-- Per foreign-key edge: child rows whose non-null key equals no parent id.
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
