-- Display title, type label and signed amount of every transaction.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT DISTINCT ON (id) id, name FROM products ORDER BY id)
SELECT t.id, t.type,
       CASE WHEN t.description IS NOT NULL AND t.description <> '' THEN t.description
            WHEN t.type = 'sale' THEN coalesce(p.name, 'Sale')
            WHEN t.type = 'purchase' THEN CASE WHEN p.name IS NOT NULL THEN 'Purchase ' || p.name ELSE 'Purchase flowers' END
            ELSE 'Operating expense' END AS title,
       CASE t.type WHEN 'sale' THEN 'Sale' WHEN 'purchase' THEN 'Purchase' WHEN 'expense' THEN 'Expense'
                   WHEN 'adjustment' THEN 'NRV adjustment' ELSE t.type END AS label,
       CAST(CASE WHEN t.type = 'adjustment' THEN t.gross_profit ELSE t.subtotal + t.vat_amount END AS DECIMAL(17,2)) AS amount,
       t.occurred_at
FROM t LEFT JOIN p ON p.id = t.product_id
