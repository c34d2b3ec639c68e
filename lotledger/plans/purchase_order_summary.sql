-- Per purchase order: lines, total cost and lines with their lot (smallest linked lot id).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
l AS (SELECT source_transaction_id, min(id) AS lot_id FROM stock_lots
      WHERE source_transaction_id IS NOT NULL GROUP BY 1)
SELECT t.group_id, count(*) AS lines, CAST(sum(t.subtotal) AS DECIMAL(26,2)) AS total,
       list({'id': t.id, 'lot_id': l.lot_id, 'product_id': t.product_id, 'quantity': t.quantity, 'unit_cost': t.unit_price}
            ORDER BY t.created_at, t.id) AS items
FROM t LEFT JOIN l ON l.source_transaction_id = t.id
WHERE t.type = 'purchase' GROUP BY t.group_id
