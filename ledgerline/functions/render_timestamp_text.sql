-- Transaction times as export text, as stored, fraction only when non-zero.
SELECT id, CAST(data_movimento AS VARCHAR) AS data_text FROM movimento
