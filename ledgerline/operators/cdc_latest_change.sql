-- Per transaction id of the change feed, the change with the highest lsn.
SELECT DISTINCT id, lsn, op, commit_ts, op = 'D' AS deleted FROM (
    SELECT *, max(lsn) OVER (PARTITION BY id) AS newest FROM movimento_cdc
) WHERE lsn = newest
