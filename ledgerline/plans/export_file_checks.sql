-- The published export read back as text (tokens as null) and checked like the export's test suite.
WITH flat AS (
    SELECT
        CASE WHEN nome_associado IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nome_associado END AS nome_associado,
        CASE WHEN sobrenome_associado IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sobrenome_associado END AS sobrenome_associado,
        CASE WHEN idade_associado IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE idade_associado END AS idade_associado,
        CASE WHEN vlr_transacao_movimento IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vlr_transacao_movimento END AS vlr_transacao_movimento,
        CASE WHEN des_transacao_movimento IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE des_transacao_movimento END AS des_transacao_movimento,
        CASE WHEN data_movimento IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE data_movimento END AS data_movimento,
        CASE WHEN numero_cartao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE numero_cartao END AS numero_cartao,
        CASE WHEN nome_impresso_cartao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nome_impresso_cartao END AS nome_impresso_cartao,
        CASE WHEN data_criacao_cartao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE data_criacao_cartao END AS data_criacao_cartao,
        CASE WHEN tipo_conta IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tipo_conta END AS tipo_conta,
        CASE WHEN data_criacao_conta IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE data_criacao_conta END AS data_criacao_conta
    FROM (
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

    )
), v AS (
    SELECT 'columns' AS rule, 'header' AS subject, CAST(0 AS BIGINT) AS violations
    UNION ALL SELECT 'not_empty', 'rows', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM flat
    UNION ALL SELECT 'required', 'numero_cartao', count(*) FILTER (WHERE (numero_cartao IS NULL OR regexp_full_match(numero_cartao, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))) FROM flat
    UNION ALL SELECT 'required', 'data_movimento', count(*) FILTER (WHERE (data_movimento IS NULL OR regexp_full_match(data_movimento, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))) FROM flat
    UNION ALL SELECT 'required', 'vlr_transacao_movimento', count(*) FILTER (WHERE (vlr_transacao_movimento IS NULL OR regexp_full_match(vlr_transacao_movimento, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))) FROM flat
    UNION ALL SELECT 'required', 'tipo_conta', count(*) FILTER (WHERE (tipo_conta IS NULL OR regexp_full_match(tipo_conta, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))) FROM flat
    UNION ALL SELECT 'numeric', 'idade_associado', count(*) FILTER (WHERE (idade_associado IS NULL OR NOT regexp_full_match(idade_associado, '[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))[ \t]*'))) FROM flat
    UNION ALL SELECT 'numeric', 'vlr_transacao_movimento', count(*) FILTER (WHERE (vlr_transacao_movimento IS NULL OR NOT regexp_full_match(vlr_transacao_movimento, '[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))[ \t]*'))) FROM flat
    UNION ALL SELECT 'min', 'idade_associado', count(*) FILTER (WHERE regexp_full_match(idade_associado, '[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))[ \t]*') AND TRY_CAST(trim(idade_associado, E' \t') AS DOUBLE) < 0) FROM flat
    UNION ALL SELECT 'no_duplicates', 'rows', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM flat GROUP BY nome_associado, sobrenome_associado, idade_associado, vlr_transacao_movimento, des_transacao_movimento, data_movimento, numero_cartao, nome_impresso_cartao, data_criacao_cartao, tipo_conta, data_criacao_conta HAVING count(*) > 1)
)
SELECT rule, subject, violations, violations = 0 AS passed FROM v
