-- Non-null landed values that do not fit the declared type.
SELECT 'type' AS rule, 'associado.id' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM associado_landed WHERE id IS NOT NULL AND NOT (regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'associado.nome' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM associado_landed WHERE nome IS NOT NULL AND NOT (length(nome) <= 100)
UNION ALL
SELECT 'type' AS rule, 'associado.sobrenome' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM associado_landed WHERE sobrenome IS NOT NULL AND NOT (length(sobrenome) <= 100)
UNION ALL
SELECT 'type' AS rule, 'associado.idade' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM associado_landed WHERE idade IS NOT NULL AND NOT (regexp_full_match(idade, '-?[0-9]+') AND TRY_CAST(idade AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'associado.email' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM associado_landed WHERE email IS NOT NULL AND NOT (length(email) <= 150)
UNION ALL
SELECT 'type' AS rule, 'conta.id' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM conta_landed WHERE id IS NOT NULL AND NOT (regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'conta.tipo' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM conta_landed WHERE tipo IS NOT NULL AND NOT (length(tipo) <= 30)
UNION ALL
SELECT 'type' AS rule, 'conta.data_criacao' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM conta_landed WHERE data_criacao IS NOT NULL AND NOT (regexp_full_match(data_criacao, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AND data_criacao >= '0001' AND TRY_CAST(data_criacao AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'conta.id_associado' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM conta_landed WHERE id_associado IS NOT NULL AND NOT (regexp_full_match(id_associado, '-?[0-9]+') AND TRY_CAST(id_associado AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'cartao.id' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM cartao_landed WHERE id IS NOT NULL AND NOT (regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'cartao.num_cartao' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM cartao_landed WHERE num_cartao IS NOT NULL AND NOT (regexp_full_match(num_cartao, '-?[0-9]+') AND TRY_CAST(num_cartao AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'cartao.nom_impresso' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM cartao_landed WHERE nom_impresso IS NOT NULL AND NOT (length(nom_impresso) <= 100)
UNION ALL
SELECT 'type' AS rule, 'cartao.data_criacao' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM cartao_landed WHERE data_criacao IS NOT NULL AND NOT (regexp_full_match(data_criacao, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AND data_criacao >= '0001' AND TRY_CAST(data_criacao AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'cartao.id_conta' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM cartao_landed WHERE id_conta IS NOT NULL AND NOT (regexp_full_match(id_conta, '-?[0-9]+') AND TRY_CAST(id_conta AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'cartao.id_associado' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM cartao_landed WHERE id_associado IS NOT NULL AND NOT (regexp_full_match(id_associado, '-?[0-9]+') AND TRY_CAST(id_associado AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'movimento.id' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM movimento_landed WHERE id IS NOT NULL AND NOT (regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'movimento.vlr_transacao' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM movimento_landed WHERE vlr_transacao IS NOT NULL AND NOT (regexp_full_match(vlr_transacao, '-?[0-9]{1,8}(\.[0-9]{1,2})?'))
UNION ALL
SELECT 'type' AS rule, 'movimento.des_transacao' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM movimento_landed WHERE des_transacao IS NOT NULL AND NOT (length(des_transacao) <= 200)
UNION ALL
SELECT 'type' AS rule, 'movimento.data_movimento' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM movimento_landed WHERE data_movimento IS NOT NULL AND NOT (regexp_full_match(data_movimento, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AND data_movimento >= '0001' AND TRY_CAST(data_movimento AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'type' AS rule, 'movimento.id_cartao' AS subject, count(*) AS violations, count(*) = 0 AS passed FROM movimento_landed WHERE id_cartao IS NOT NULL AND NOT (regexp_full_match(id_cartao, '-?[0-9]+') AND TRY_CAST(id_cartao AS INTEGER) IS NOT NULL)
