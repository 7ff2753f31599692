-- Transaction-card rows joined to the card's account; the account owner kept as owner_id.
SELECT m.id AS movimento_id, ct.id AS id_cartao, ct.id_conta, c.tipo, c.data_criacao AS data_criacao_conta, c.id_associado AS owner_id
FROM movimento m JOIN cartao ct ON m.id_cartao = ct.id JOIN conta c ON ct.id_conta = c.id
