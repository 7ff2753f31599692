-- Member ages as export text.
SELECT id, CAST(idade AS VARCHAR) AS idade_text FROM associado
