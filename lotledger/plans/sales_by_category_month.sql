-- Sales per local month and normalised product category ('unknown' without a product).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT DISTINCT ON (id) id, lower(trim(category)) AS category FROM products ORDER BY id)
SELECT strftime(DATE '1970-01-01' + CAST(floor((epoch(t.occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month,
       coalesce(p.category, 'unknown') AS category, count(*) AS sales,
       CAST(sum(t.quantity) AS DECIMAL(24,3)) AS quantity, CAST(sum(t.subtotal) AS DECIMAL(26,2)) AS revenue,
       CAST(sum(t.gross_profit) AS DECIMAL(26,2)) AS gross_profit
FROM t LEFT JOIN p ON p.id = t.product_id
WHERE t.type = 'sale'
GROUP BY 1, 2
