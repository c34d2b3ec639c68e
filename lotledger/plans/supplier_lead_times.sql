-- Days from each purchase order to the first later sale from its lots, per supplier.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
s AS (SELECT DISTINCT ON (id) id, name FROM suppliers ORDER BY id),
l AS (SELECT DISTINCT ON (id) * FROM stock_lots ORDER BY id),
p AS (SELECT id, group_id, min(created_at) OVER (PARTITION BY group_id) AS ordered_at FROM t WHERE type = 'purchase'),
lots AS (
    SELECT l.id AS lot_id, p.group_id, p.ordered_at,
           coalesce(lower(trim(coalesce(s.name, CASE WHEN length(trim(l.supplier)) > 0 THEN l.supplier END))), '') AS supplier
    FROM l JOIN p ON p.id = l.source_transaction_id LEFT JOIN s ON s.id = l.supplier_id),
drawn AS (SELECT created_at, unnest(fifo_allocations).batch_id AS lot_id FROM t WHERE type = 'sale'),
o AS (
    SELECT supplier, lots.group_id, ordered_at, min(created_at) FILTER (created_at >= ordered_at) AS sold_at
    FROM lots LEFT JOIN drawn USING (lot_id) GROUP BY 1, 2, 3),
d AS (SELECT supplier, CAST(sold_at + INTERVAL 7 HOUR AS DATE) - CAST(ordered_at + INTERVAL 7 HOUR AS DATE) AS days FROM o)
SELECT supplier, count(*) AS orders, count(days) AS sold_orders, avg(days) AS mean_days,
       median(days) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM d GROUP BY supplier
