-- The flat view as the default CSV dialect reads it back: edge characters up to U+0020 dropped, blank as null.
SELECT
    NULLIF(regexp_replace(nome_associado, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS nome_associado,
    NULLIF(regexp_replace(sobrenome_associado, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS sobrenome_associado,
    NULLIF(regexp_replace(idade_associado, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS idade_associado,
    NULLIF(regexp_replace(vlr_transacao_movimento, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS vlr_transacao_movimento,
    NULLIF(regexp_replace(des_transacao_movimento, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS des_transacao_movimento,
    NULLIF(regexp_replace(data_movimento, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS data_movimento,
    NULLIF(regexp_replace(numero_cartao, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS numero_cartao,
    NULLIF(regexp_replace(nome_impresso_cartao, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS nome_impresso_cartao,
    NULLIF(regexp_replace(data_criacao_cartao, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS data_criacao_cartao,
    NULLIF(regexp_replace(tipo_conta, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS tipo_conta,
    NULLIF(regexp_replace(data_criacao_conta, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS data_criacao_conta
FROM (
SELECT
    a.nome AS nome_associado,
    a.sobrenome AS sobrenome_associado,
    CAST(a.idade AS VARCHAR) AS idade_associado,
    CAST(m.vlr_transacao AS VARCHAR) AS vlr_transacao_movimento,
    m.des_transacao AS des_transacao_movimento,
    CAST(m.data_movimento AS VARCHAR) AS data_movimento,
    CAST(ct.num_cartao AS VARCHAR) AS numero_cartao,
    ct.nom_impresso AS nome_impresso_cartao,
    CAST(ct.data_criacao AS VARCHAR) AS data_criacao_cartao,
    c.tipo AS tipo_conta,
    CAST(c.data_criacao AS VARCHAR) AS data_criacao_conta
FROM movimento m
JOIN cartao ct ON ct.id = m.id_cartao
JOIN conta c ON c.id = ct.id_conta
JOIN associado a ON a.id = ct.id_associado
)
