-- Per local month: purchases, those recording an invoice, and those whose file is in the archive.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
f AS (SELECT DISTINCT path FROM invoice_files)
SELECT strftime(DATE '1970-01-01' + CAST(floor((epoch(t.occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS purchases, count(t.supplier_invoice_path) AS with_invoice, count(f.path) AS stored,
       CAST(count(t.supplier_invoice_path) AS DOUBLE) / count(*) AS share
FROM t LEFT JOIN f ON f.path = t.supplier_invoice_path
WHERE t.type = 'purchase'
GROUP BY 1
