"""DataFrame operators: joins, flatten, audits, checks, change-feed merges and scans."""
