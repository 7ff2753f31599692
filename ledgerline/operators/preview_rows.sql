-- The first 19 flat rows in ascending order of every column, nulls first, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY nome_associado ASC NULLS FIRST, sobrenome_associado ASC NULLS FIRST, idade_associado ASC NULLS FIRST, vlr_transacao_movimento ASC NULLS FIRST, des_transacao_movimento ASC NULLS FIRST, data_movimento ASC NULLS FIRST, numero_cartao ASC NULLS FIRST, nome_impresso_cartao ASC NULLS FIRST, data_criacao_cartao ASC NULLS FIRST, tipo_conta ASC NULLS FIRST, data_criacao_conta ASC NULLS FIRST) AS INTEGER) AS row_no, * FROM (
    SELECT * FROM (
        SELECT a.nome AS nome_associado, a.sobrenome AS sobrenome_associado, CAST(a.idade AS VARCHAR) AS idade_associado,
               CAST(m.vlr_transacao AS VARCHAR) AS vlr_transacao_movimento, m.des_transacao AS des_transacao_movimento,
               CAST(m.data_movimento AS VARCHAR) AS data_movimento, CAST(ct.num_cartao AS VARCHAR) AS numero_cartao,
               ct.nom_impresso AS nome_impresso_cartao, CAST(ct.data_criacao AS VARCHAR) AS data_criacao_cartao,
               c.tipo AS tipo_conta, CAST(c.data_criacao AS VARCHAR) AS data_criacao_conta
        FROM movimento m JOIN cartao ct ON ct.id = m.id_cartao JOIN conta c ON c.id = ct.id_conta JOIN associado a ON a.id = ct.id_associado
    ) ORDER BY nome_associado ASC NULLS FIRST, sobrenome_associado ASC NULLS FIRST, idade_associado ASC NULLS FIRST, vlr_transacao_movimento ASC NULLS FIRST, des_transacao_movimento ASC NULLS FIRST, data_movimento ASC NULLS FIRST, numero_cartao ASC NULLS FIRST, nome_impresso_cartao ASC NULLS FIRST, data_criacao_cartao ASC NULLS FIRST, tipo_conta ASC NULLS FIRST, data_criacao_conta ASC NULLS FIRST LIMIT 19
)
