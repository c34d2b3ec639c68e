-- Per product, local dates 2023-01-01..2024-06-30: sales, quantity, revenue, cost, profit, revaluations, margin.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
r AS (SELECT * FROM t
      WHERE occurred_at >= TIMESTAMPTZ '2022-12-31 17:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-06-30 17:00:00+00'
        AND product_id IS NOT NULL AND type IN ('sale', 'adjustment')),
p AS (SELECT DISTINCT ON (id) id, name FROM products ORDER BY id),
s AS (
    SELECT product_id,
           count(*) FILTER (WHERE type = 'sale') AS sales,
           coalesce(sum(quantity) FILTER (WHERE type = 'sale'), 0) AS quantity,
           coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS revenue,
           coalesce(sum(cogs) FILTER (WHERE type = 'sale'), 0) AS cogs,
           coalesce(sum(gross_profit) FILTER (WHERE type = 'sale'), 0) AS gross_profit,
           coalesce(sum(gross_profit) FILTER (WHERE type = 'adjustment'), 0) AS adjustments
    FROM r GROUP BY product_id)
SELECT s.product_id, p.name, s.sales, CAST(s.quantity AS DECIMAL(24,3)) AS quantity,
       CAST(s.revenue AS DECIMAL(26,2)) AS revenue, CAST(s.cogs AS DECIMAL(26,2)) AS cogs,
       CAST(s.gross_profit AS DECIMAL(26,2)) AS gross_profit, CAST(s.adjustments AS DECIMAL(26,2)) AS adjustments,
       CASE WHEN s.revenue <> 0 THEN CAST(s.gross_profit AS DOUBLE) / CAST(s.revenue AS DOUBLE) END AS margin
FROM s LEFT JOIN p ON p.id = s.product_id
