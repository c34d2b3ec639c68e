-- Every transaction with product name and unit, its lot's conformed quantities, supplier and invoice flag.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT DISTINCT ON (id) id, name, unit FROM products ORDER BY id),
s AS (SELECT DISTINCT ON (id) id, name FROM suppliers ORDER BY id),
l AS (SELECT DISTINCT ON (source_transaction_id) source_transaction_id, supplier_id, supplier,
             coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem
      FROM stock_lots WHERE source_transaction_id IS NOT NULL ORDER BY source_transaction_id, id)
SELECT t.id, t.type, p.name AS product_name, p.unit, l.q_in AS lot_quantity_in, l.q_rem AS lot_quantity_remaining,
       coalesce(s.name, CASE WHEN length(trim(l.supplier)) > 0 THEN l.supplier END, '') AS supplier,
       t.supplier_invoice_path IS NOT NULL AS has_invoice
FROM t LEFT JOIN p ON p.id = t.product_id
       LEFT JOIN l ON l.source_transaction_id = t.id
       LEFT JOIN s ON s.id = l.supplier_id
