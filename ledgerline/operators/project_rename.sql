-- The flat view's columns before rendering, with source types.
SELECT a.nome AS nome_associado, a.sobrenome AS sobrenome_associado, a.idade AS idade_associado,
       m.vlr_transacao AS vlr_transacao_movimento, m.des_transacao AS des_transacao_movimento,
       m.data_movimento AS data_movimento, ct.num_cartao AS numero_cartao, ct.nom_impresso AS nome_impresso_cartao,
       ct.data_criacao AS data_criacao_cartao, c.tipo AS tipo_conta, c.data_criacao AS data_criacao_conta
FROM movimento m JOIN cartao ct ON ct.id = m.id_cartao JOIN conta c ON c.id = ct.id_conta JOIN associado a ON a.id = ct.id_associado
