-- June 2024 sales report rows with the business envelope, as written to JSON lines.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT DISTINCT ON (id) id, name, unit FROM products ORDER BY id),
s AS (SELECT t.*, p.name AS product_name, p.unit FROM t LEFT JOIN p ON p.id = t.product_id
      WHERE t.type = 'sale' AND t.occurred_at >= TIMESTAMPTZ '2024-05-31 17:00:00+00'
        AND t.occurred_at < TIMESTAMPTZ '2024-06-30 17:00:00+00')
SELECT row_number() OVER (ORDER BY occurred_at, id) AS row_no, id, occurred_at, product_name, unit,
       quantity, unit_price, subtotal, vat_rate, vat_amount, cogs, gross_profit, description,
       'Flower Shop' AS business_name, 'Jakarta' AS location,
       DATE '2024-06-01' AS period_start, DATE '2024-06-30' AS period_end
FROM s
