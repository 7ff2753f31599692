-- The flat view of the landed rows that the declared schema accepts.
WITH associado_judged AS (
    SELECT t.*, list_sort(list_filter([
        CASE WHEN t.id IS NOT NULL AND NOT (regexp_full_match(t.id, '-?[0-9]+') AND TRY_CAST(t.id AS INTEGER) IS NOT NULL) THEN 'type id' END,
        CASE WHEN t.nome IS NOT NULL AND NOT (length(t.nome) <= 100) THEN 'type nome' END,
        CASE WHEN t.sobrenome IS NOT NULL AND NOT (length(t.sobrenome) <= 100) THEN 'type sobrenome' END,
        CASE WHEN t.idade IS NOT NULL AND NOT (regexp_full_match(t.idade, '-?[0-9]+') AND TRY_CAST(t.idade AS INTEGER) IS NOT NULL) THEN 'type idade' END,
        CASE WHEN t.email IS NOT NULL AND NOT (length(t.email) <= 150) THEN 'type email' END,
        CASE WHEN t.id IS NULL THEN 'not_null id' END,
        CASE WHEN t.nome IS NULL THEN 'not_null nome' END,
        CASE WHEN t.sobrenome IS NULL THEN 'not_null sobrenome' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM associado_landed t
), associado_ok AS (
    SELECT CAST(id AS INTEGER) AS id, min(row_no) AS row_no FROM associado_judged WHERE len(reasons) = 0 GROUP BY CAST(id AS INTEGER)
), conta_judged AS (
    SELECT t.*, list_sort(list_filter([
        CASE WHEN t.id IS NOT NULL AND NOT (regexp_full_match(t.id, '-?[0-9]+') AND TRY_CAST(t.id AS INTEGER) IS NOT NULL) THEN 'type id' END,
        CASE WHEN t.tipo IS NOT NULL AND NOT (length(t.tipo) <= 30) THEN 'type tipo' END,
        CASE WHEN t.data_criacao IS NOT NULL AND NOT (regexp_full_match(t.data_criacao, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AND t.data_criacao >= '0001' AND TRY_CAST(t.data_criacao AS TIMESTAMP) IS NOT NULL) THEN 'type data_criacao' END,
        CASE WHEN t.id_associado IS NOT NULL AND NOT (regexp_full_match(t.id_associado, '-?[0-9]+') AND TRY_CAST(t.id_associado AS INTEGER) IS NOT NULL) THEN 'type id_associado' END,
        CASE WHEN t.id IS NULL THEN 'not_null id' END,
        CASE WHEN t.tipo IS NULL THEN 'not_null tipo' END,
        CASE WHEN t.data_criacao IS NULL THEN 'not_null data_criacao' END,
        CASE WHEN t.id_associado IS NULL THEN 'not_null id_associado' END,
        CASE WHEN regexp_full_match(t.id_associado, '-?[0-9]+') AND TRY_CAST(t.id_associado AS INTEGER) IS NOT NULL AND p_id_associado.id IS NULL THEN 'foreign_key id_associado' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM conta_landed t
    LEFT JOIN associado_ok p_id_associado ON p_id_associado.id = TRY_CAST(t.id_associado AS INTEGER)
), conta_ok AS (
    SELECT CAST(id AS INTEGER) AS id, min(row_no) AS row_no FROM conta_judged WHERE len(reasons) = 0 GROUP BY CAST(id AS INTEGER)
), cartao_judged AS (
    SELECT t.*, list_sort(list_filter([
        CASE WHEN t.id IS NOT NULL AND NOT (regexp_full_match(t.id, '-?[0-9]+') AND TRY_CAST(t.id AS INTEGER) IS NOT NULL) THEN 'type id' END,
        CASE WHEN t.num_cartao IS NOT NULL AND NOT (regexp_full_match(t.num_cartao, '-?[0-9]+') AND TRY_CAST(t.num_cartao AS BIGINT) IS NOT NULL) THEN 'type num_cartao' END,
        CASE WHEN t.nom_impresso IS NOT NULL AND NOT (length(t.nom_impresso) <= 100) THEN 'type nom_impresso' END,
        CASE WHEN t.data_criacao IS NOT NULL AND NOT (regexp_full_match(t.data_criacao, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AND t.data_criacao >= '0001' AND TRY_CAST(t.data_criacao AS TIMESTAMP) IS NOT NULL) THEN 'type data_criacao' END,
        CASE WHEN t.id_conta IS NOT NULL AND NOT (regexp_full_match(t.id_conta, '-?[0-9]+') AND TRY_CAST(t.id_conta AS INTEGER) IS NOT NULL) THEN 'type id_conta' END,
        CASE WHEN t.id_associado IS NOT NULL AND NOT (regexp_full_match(t.id_associado, '-?[0-9]+') AND TRY_CAST(t.id_associado AS INTEGER) IS NOT NULL) THEN 'type id_associado' END,
        CASE WHEN t.id IS NULL THEN 'not_null id' END,
        CASE WHEN t.num_cartao IS NULL THEN 'not_null num_cartao' END,
        CASE WHEN t.data_criacao IS NULL THEN 'not_null data_criacao' END,
        CASE WHEN t.id_conta IS NULL THEN 'not_null id_conta' END,
        CASE WHEN t.id_associado IS NULL THEN 'not_null id_associado' END,
        CASE WHEN regexp_full_match(t.id_conta, '-?[0-9]+') AND TRY_CAST(t.id_conta AS INTEGER) IS NOT NULL AND p_id_conta.id IS NULL THEN 'foreign_key id_conta' END,
        CASE WHEN regexp_full_match(t.id_associado, '-?[0-9]+') AND TRY_CAST(t.id_associado AS INTEGER) IS NOT NULL AND p_id_associado.id IS NULL THEN 'foreign_key id_associado' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM cartao_landed t
    LEFT JOIN conta_ok p_id_conta ON p_id_conta.id = TRY_CAST(t.id_conta AS INTEGER)
    LEFT JOIN associado_ok p_id_associado ON p_id_associado.id = TRY_CAST(t.id_associado AS INTEGER)
), cartao_ok AS (
    SELECT CAST(id AS INTEGER) AS id, min(row_no) AS row_no FROM cartao_judged WHERE len(reasons) = 0 GROUP BY CAST(id AS INTEGER)
), movimento_judged AS (
    SELECT t.*, list_sort(list_filter([
        CASE WHEN t.id IS NOT NULL AND NOT (regexp_full_match(t.id, '-?[0-9]+') AND TRY_CAST(t.id AS INTEGER) IS NOT NULL) THEN 'type id' END,
        CASE WHEN t.vlr_transacao IS NOT NULL AND NOT (regexp_full_match(t.vlr_transacao, '-?[0-9]{1,8}(\.[0-9]{1,2})?')) THEN 'type vlr_transacao' END,
        CASE WHEN t.des_transacao IS NOT NULL AND NOT (length(t.des_transacao) <= 200) THEN 'type des_transacao' END,
        CASE WHEN t.data_movimento IS NOT NULL AND NOT (regexp_full_match(t.data_movimento, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AND t.data_movimento >= '0001' AND TRY_CAST(t.data_movimento AS TIMESTAMP) IS NOT NULL) THEN 'type data_movimento' END,
        CASE WHEN t.id_cartao IS NOT NULL AND NOT (regexp_full_match(t.id_cartao, '-?[0-9]+') AND TRY_CAST(t.id_cartao AS INTEGER) IS NOT NULL) THEN 'type id_cartao' END,
        CASE WHEN t.id IS NULL THEN 'not_null id' END,
        CASE WHEN t.vlr_transacao IS NULL THEN 'not_null vlr_transacao' END,
        CASE WHEN t.data_movimento IS NULL THEN 'not_null data_movimento' END,
        CASE WHEN t.id_cartao IS NULL THEN 'not_null id_cartao' END,
        CASE WHEN regexp_full_match(t.id_cartao, '-?[0-9]+') AND TRY_CAST(t.id_cartao AS INTEGER) IS NOT NULL AND p_id_cartao.id IS NULL THEN 'foreign_key id_cartao' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM movimento_landed t
    LEFT JOIN cartao_ok p_id_cartao ON p_id_cartao.id = TRY_CAST(t.id_cartao AS INTEGER)
), movimento_ok AS (
    SELECT CAST(id AS INTEGER) AS id, min(row_no) AS row_no FROM movimento_judged WHERE len(reasons) = 0 GROUP BY CAST(id AS INTEGER)
)
SELECT
    m.row_no,
    a.nome AS nome_associado,
    a.sobrenome AS sobrenome_associado,
    CAST(CAST(a.idade AS INTEGER) AS VARCHAR) AS idade_associado,
    CAST(CAST(m.vlr_transacao AS DECIMAL(10, 2)) AS VARCHAR) AS vlr_transacao_movimento,
    m.des_transacao AS des_transacao_movimento,
    CAST(CAST(m.data_movimento AS TIMESTAMP) AS VARCHAR) AS data_movimento,
    CAST(CAST(ct.num_cartao AS BIGINT) AS VARCHAR) AS numero_cartao,
    ct.nom_impresso AS nome_impresso_cartao,
    CAST(CAST(ct.data_criacao AS TIMESTAMP) AS VARCHAR) AS data_criacao_cartao,
    c.tipo AS tipo_conta,
    CAST(CAST(c.data_criacao AS TIMESTAMP) AS VARCHAR) AS data_criacao_conta
FROM movimento_judged m
JOIN movimento_ok USING (row_no)
JOIN cartao_ok ON cartao_ok.id = CAST(m.id_cartao AS INTEGER)
JOIN cartao_judged ct ON ct.row_no = cartao_ok.row_no
JOIN conta_ok ON conta_ok.id = CAST(ct.id_conta AS INTEGER)
JOIN conta_judged c ON c.row_no = conta_ok.row_no
JOIN associado_ok ON associado_ok.id = CAST(ct.id_associado AS INTEGER)
JOIN associado_judged a ON a.row_no = associado_ok.row_no
