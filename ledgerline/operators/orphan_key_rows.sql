-- Child rows whose non-null reference equals no parent id, one row per child row.
SELECT 'movimento.id_cartao' AS edge, m.id AS child_id, m.id_cartao AS missing_key FROM movimento m
WHERE m.id_cartao IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cartao p WHERE p.id = m.id_cartao)
UNION ALL
SELECT 'cartao.id_conta', ct.id, ct.id_conta FROM cartao ct
WHERE ct.id_conta IS NOT NULL AND NOT EXISTS (SELECT 1 FROM conta p WHERE p.id = ct.id_conta)
UNION ALL
SELECT 'cartao.id_associado', ct.id, ct.id_associado FROM cartao ct
WHERE ct.id_associado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM associado p WHERE p.id = ct.id_associado)
UNION ALL
SELECT 'conta.id_associado', c.id, c.id_associado FROM conta c
WHERE c.id_associado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM associado p WHERE p.id = c.id_associado)
