-- Purchase spending per local month and supplier (through the purchase's lot).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
s AS (SELECT DISTINCT ON (id) id, name FROM suppliers ORDER BY id),
l AS (SELECT DISTINCT ON (source_transaction_id) source_transaction_id, supplier_id, supplier
      FROM stock_lots WHERE source_transaction_id IS NOT NULL ORDER BY source_transaction_id, id)
SELECT strftime(DATE '1970-01-01' + CAST(floor((epoch(t.occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month,
       coalesce(lower(trim(coalesce(s.name, l.supplier))), '') AS supplier,
       count(*) AS purchases, CAST(sum(t.quantity) AS DECIMAL(24,3)) AS quantity,
       CAST(sum(t.subtotal) AS DECIMAL(26,2)) AS spend
FROM t LEFT JOIN l ON l.source_transaction_id = t.id LEFT JOIN s ON s.id = l.supplier_id
WHERE t.type = 'purchase'
GROUP BY 1, 2
