-- Rows joined to the member who holds the card, never to the account owner.
SELECT m.id AS movimento_id, ct.id AS id_cartao, a.id AS holder_id, c.id_associado AS owner_id, a.nome, a.sobrenome, a.idade
FROM movimento m JOIN cartao ct ON m.id_cartao = ct.id JOIN conta c ON ct.id_conta = c.id JOIN associado a ON a.id = ct.id_associado
