-- Pairs of products sold in one order, and their lift over chance.
WITH sales AS (
    SELECT DISTINCT group_id, product_id FROM ledger_entries WHERE type = 'sale' AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM sales GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM sales a JOIN sales b ON a.group_id = b.group_id AND a.product_id < b.product_id
    GROUP BY 1, 2)
SELECT product_a, product_b, orders, ca.n AS orders_a, cb.n AS orders_b,
       CAST(orders * (SELECT count(DISTINCT group_id) FROM sales) AS DOUBLE) / (ca.n * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.product_id = product_a JOIN counts cb ON cb.product_id = product_b
