-- Transactions of a written snapshot: one row per id with its local month (UTC+7).
SELECT *, strftime(DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month
FROM (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id)
