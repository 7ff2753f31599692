-- Transactions the flat view drops, with the first join hop at which each fails.
SELECT * FROM (
    SELECT m.id, m.id_cartao,
        CASE
            WHEN m.id_cartao IS NULL THEN 'null_card'
            WHEN NOT EXISTS (SELECT 1 FROM cartao ct WHERE ct.id = m.id_cartao) THEN 'unknown_card'
            WHEN NOT EXISTS (SELECT 1 FROM cartao ct JOIN conta c ON c.id = ct.id_conta WHERE ct.id = m.id_cartao) THEN 'unknown_account'
            WHEN NOT EXISTS (
                SELECT 1 FROM cartao ct JOIN conta c ON c.id = ct.id_conta JOIN associado a ON a.id = ct.id_associado
                WHERE ct.id = m.id_cartao) THEN 'unknown_holder'
        END AS reason
    FROM movimento m
) WHERE reason IS NOT NULL
