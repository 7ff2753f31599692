-- Distance between the values of each month and those of the latest earlier month with rows.
WITH flat AS (
    SELECT strftime(m.data_movimento, '%Y-%m') AS mes, a.idade, m.vlr_transacao, ct.tipo, m.des_transacao
    FROM movimento m
    JOIN cartao c ON c.id = m.id_cartao
    JOIN conta ct ON ct.id = c.id_conta
    JOIN associado a ON a.id = c.id_associado
    WHERE m.data_movimento IS NOT NULL
), cells AS (
    SELECT mes, 'idade_associado' AS column_name, CAST(idade AS DOUBLE) AS number, NULL AS text FROM flat
    UNION ALL SELECT mes, 'vlr_transacao_movimento', CAST(vlr_transacao AS DOUBLE), NULL FROM flat
    UNION ALL SELECT mes, 'tipo_conta', NULL, tipo FROM flat
    UNION ALL SELECT mes, 'des_transacao_movimento', NULL, des_transacao FROM flat
), months AS (
    SELECT mes, column_name, count(*) AS total, count(coalesce(CAST(number AS VARCHAR), text)) AS known FROM cells GROUP BY ALL
), pairs AS (
    SELECT *, lag(mes) OVER w AS earlier, lag(known) OVER w AS known_earlier FROM months WINDOW w AS (PARTITION BY column_name ORDER BY mes)
), shares AS (
    SELECT p.mes, column_name, number, text, sum(CASE WHEN c.mes = p.mes THEN p.known_earlier ELSE -p.known END) AS change
    FROM pairs p JOIN cells c USING (column_name)
    WHERE c.mes IN (p.mes, p.earlier) AND p.earlier IS NOT NULL AND coalesce(CAST(number AS VARCHAR), text) IS NOT NULL
    GROUP BY ALL
), sums AS (
    SELECT *, sum(change) OVER (PARTITION BY mes, column_name ORDER BY number) AS running FROM shares
), gaps AS (
    SELECT mes, column_name, CASE WHEN max(number) IS NOT NULL THEN CAST(max(abs(running)) AS DOUBLE) ELSE CAST(sum(abs(change)) AS DOUBLE) / 2 END AS gap FROM sums GROUP BY ALL
)
SELECT p.mes, p.column_name, p.total AS rows, (p.total - p.known) / p.total AS null_share, CASE WHEN p.known > 0 AND p.known_earlier > 0 THEN g.gap / (CAST(p.known AS DOUBLE) * p.known_earlier) END AS distance
FROM pairs p LEFT JOIN gaps g USING (mes, column_name)
WHERE p.earlier IS NOT NULL
