-- Each transaction joined to its card.
SELECT m.id AS movimento_id, ct.id AS id_cartao, ct.id_conta, ct.id_associado, m.vlr_transacao, m.data_movimento, ct.num_cartao
FROM movimento m JOIN cartao ct ON m.id_cartao = ct.id
