-- Transaction amounts as export text, two decimals kept.
SELECT id, CAST(vlr_transacao AS VARCHAR) AS amount_text FROM movimento
