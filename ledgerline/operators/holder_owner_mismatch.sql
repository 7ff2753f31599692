-- Cards whose holder differs from the owner of the card's account, with their transaction counts.
SELECT ct.id AS id_cartao, ct.id_conta, ct.id_associado AS holder_id, c.id_associado AS owner_id,
       (SELECT count(*) FROM movimento m WHERE m.id_cartao = ct.id) AS transactions
FROM cartao ct JOIN conta c ON c.id = ct.id_conta
WHERE ct.id_associado IS DISTINCT FROM c.id_associado
