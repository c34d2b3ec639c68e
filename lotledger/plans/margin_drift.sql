-- Realised margin of posted sales per product and local month against the catalogue target margin.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
s AS (SELECT product_id,
             strftime(DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS month,
             count(*) AS sales, CAST(sum(subtotal) AS DECIMAL(26,2)) AS revenue,
             CAST(sum(gross_profit) AS DECIMAL(26,2)) AS gross_profit
      FROM t WHERE type = 'sale' AND product_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT ON (id) id, target_margin FROM products ORDER BY id)
SELECT s.product_id, s.month, s.sales, s.revenue, s.gross_profit,
       CASE WHEN s.revenue <> 0 THEN CAST(s.gross_profit AS DOUBLE) / CAST(s.revenue AS DOUBLE) END AS realised_margin,
       p.target_margin,
       CASE WHEN s.revenue <> 0 THEN CAST(s.gross_profit AS DOUBLE) / CAST(s.revenue AS DOUBLE) END
           - CAST(p.target_margin AS DOUBLE) AS drift
FROM s LEFT JOIN p ON p.id = s.product_id
