-- Card numbers as export text, every digit kept.
SELECT id, CAST(num_cartao AS VARCHAR) AS numero_cartao FROM cartao
