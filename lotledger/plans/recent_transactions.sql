-- The 100 newest transactions (ties by id) with product, lot, supplier and invoice details.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
top AS (SELECT * FROM t ORDER BY occurred_at DESC, id LIMIT 100),
p AS (SELECT DISTINCT ON (id) id, name, unit FROM products ORDER BY id),
s AS (SELECT DISTINCT ON (id) id, name FROM suppliers ORDER BY id),
l AS (SELECT DISTINCT ON (source_transaction_id) source_transaction_id, supplier_id, supplier,
             coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem
      FROM stock_lots WHERE source_transaction_id IS NOT NULL ORDER BY source_transaction_id, id)
SELECT CAST(row_number() OVER (ORDER BY top.occurred_at DESC, top.id) AS INTEGER) AS rank, top.id, top.type,
       top.occurred_at, top.description, top.subtotal, top.vat_amount, top.gross_profit,
       p.name AS product_name, p.unit, l.q_in AS lot_quantity_in, l.q_rem AS lot_quantity_remaining,
       coalesce(s.name, CASE WHEN length(trim(l.supplier)) > 0 THEN l.supplier END, '') AS supplier,
       top.supplier_invoice_path IS NOT NULL AS has_invoice
FROM top LEFT JOIN p ON p.id = top.product_id LEFT JOIN l ON l.source_transaction_id = top.id
         LEFT JOIN s ON s.id = l.supplier_id
