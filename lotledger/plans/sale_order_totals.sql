-- Per sale order: lines, totals and its lines ordered by (created_at, id).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id)
SELECT group_id, count(*) AS lines, CAST(sum(subtotal) AS DECIMAL(26,2)) AS subtotal,
       CAST(sum(vat_amount) AS DECIMAL(26,2)) AS vat, CAST(sum(subtotal) + sum(vat_amount) AS DECIMAL(26,2)) AS total,
       CAST(sum(cogs) AS DECIMAL(26,2)) AS cogs, CAST(sum(gross_profit) AS DECIMAL(26,2)) AS gross_profit,
       list({'id': id, 'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price, 'subtotal': subtotal}
            ORDER BY created_at, id) AS items
FROM t WHERE type = 'sale' GROUP BY group_id
