-- Whether each transaction description is null, empty or Unicode whitespace only.
SELECT id, coalesce(des_transacao IS NULL OR regexp_full_match(des_transacao, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), true) AS is_blank FROM movimento
