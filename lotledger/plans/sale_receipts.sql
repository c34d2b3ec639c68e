-- One receipt per sale line, numbered INV-<local yyyyMMdd>-<first 8 id characters upper-cased>.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT DISTINCT ON (id) id, name, unit FROM products ORDER BY id)
SELECT t.id,
       'INV-' || strftime(DATE '1970-01-01' + CAST(floor((epoch(t.occurred_at) + 25200) / 86400) AS INTEGER), '%Y%m%d')
           || '-' || upper(substr(t.id, 1, 8)) AS receipt_no,
       t.occurred_at, p.name AS product_name, p.unit, t.quantity, t.unit_price, t.subtotal,
       CAST(t.vat_rate * 100 AS DECIMAL(9,5)) AS vat_pct, t.vat_amount,
       CAST(t.subtotal + t.vat_amount AS DECIMAL(17,2)) AS total,
       CASE WHEN p.name IS NULL OR t.description <> p.name THEN t.description END AS note
FROM t LEFT JOIN p ON p.id = t.product_id
WHERE t.type = 'sale'
