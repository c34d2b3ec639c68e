-- Cost of goods sold per supplier, from each sale's allocation trail.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
e AS (SELECT t.id, unnest(t.fifo_allocations) AS a FROM t WHERE t.type = 'sale'),
s AS (SELECT DISTINCT ON (id) id, name FROM suppliers ORDER BY id),
l AS (SELECT DISTINCT ON (id) id, supplier_id, supplier FROM stock_lots ORDER BY id)
SELECT CASE WHEN l.id IS NOT NULL THEN coalesce(lower(trim(coalesce(s.name, CASE WHEN length(trim(l.supplier)) > 0 THEN l.supplier END))), '') END AS supplier,
       count(DISTINCT e.id) AS sales, CAST(sum(e.a.quantity) AS DECIMAL(24,3)) AS quantity,
       CAST(sum(e.a.quantity * e.a.carrying_unit_cost) AS DECIMAL(38,5)) AS cost
FROM e LEFT JOIN l ON l.id = e.a.batch_id LEFT JOIN s ON s.id = l.supplier_id
GROUP BY 1
