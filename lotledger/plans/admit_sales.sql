-- Sale commands decided in log order per product against the stock on hand (a recursive walk).
WITH RECURSIVE
c AS (SELECT DISTINCT ON (command_id) * FROM ledger_commands ORDER BY command_id),
p AS (SELECT id, bool_or(coalesce(is_active, false)) AS active FROM products GROUP BY id),
j AS (SELECT c.*, p.id IS NOT NULL AS p_exists, coalesce(p.active, false) AS p_active,
             length(trim(c.description)) AS dlen
      FROM c LEFT JOIN p ON c.product_id = p.id),
v AS (
    SELECT *, list_filter([
            CASE WHEN kind = 'expense' AND NOT coalesce(amount > 0 AND amount <= 1000000000000, false) THEN 'bad_amount' END,
            CASE WHEN kind = 'purchase' AND NOT coalesce(unit_cost > 0 AND unit_cost <= 1000000000000, false) THEN 'bad_cost' END,
            CASE WHEN (kind = 'expense' AND (description IS NULL OR dlen = 0))
                   OR (kind IN ('expense', 'sale') AND coalesce(dlen > 240, false)) THEN 'bad_description' END,
            CASE WHEN kind = 'sale' AND NOT coalesce(target_margin > 0 AND target_margin < 0.9, false) THEN 'bad_margin' END,
            CASE WHEN kind = 'nrv' AND NOT coalesce(nrv_unit >= 0 AND nrv_unit <= 1000000000000, false) THEN 'bad_nrv' END,
            CASE WHEN kind IN ('purchase', 'sale') AND NOT coalesce(quantity > 0 AND quantity <= 1000000, false) THEN 'bad_quantity' END,
            CASE WHEN kind = 'sale' AND NOT (coalesce(vat_rate, 0) >= 0 AND coalesce(vat_rate, 0) <= 1) THEN 'bad_vat' END,
            CASE WHEN coalesce(epoch_us(occurred_at) - epoch_us(posted_at) > 300000000, false) THEN 'future_time' END,
            CASE WHEN product_id IS NOT NULL AND p_exists AND NOT p_active THEN 'inactive_product' END,
            CASE WHEN coalesce(length(trim(supplier)) > 120, false) THEN 'long_supplier' END,
            CASE WHEN (kind = 'purchase' AND product_id IS NULL AND new_product IS NULL)
                   OR (kind IN ('sale', 'nrv') AND product_id IS NULL) THEN 'missing_product' END,
            CASE WHEN product_id IS NOT NULL AND NOT p_exists THEN 'unknown_product' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM j),
lg AS (SELECT * FROM v WHERE len(reasons) = 0 AND product_id IS NOT NULL AND kind IN ('purchase', 'sale', 'nrv')),
lots0 AS (
    SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
acc AS (SELECT * FROM lots0 WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                AND carry >= 0 AND carry <= unit_cost),
ev AS (
    SELECT product_id, 0 AS o1, CAST(purchase_date AS TIMESTAMPTZ) AS k1, created_at AS k2, id AS k3, 0 AS k4,
           id AS row_id, 'lot' AS kind, q_rem AS quantity, q_in AS quantity_in, unit_cost, carry AS carry0,
           purchase_date, CAST(NULL AS DECIMAL(16,2)) AS nrv_unit, CAST(NULL AS DECIMAL(5,4)) AS target_margin,
           CAST(NULL AS DECIMAL(6,5)) AS vat_rate, CAST(NULL AS TIMESTAMPTZ) AS posted_at
    FROM acc WHERE q_rem > 0
    UNION ALL
    SELECT product_id, 1, posted_at, NULL, group_id, line_no, command_id, kind,
           CASE WHEN kind <> 'nrv' THEN quantity END, CASE WHEN kind = 'purchase' THEN quantity END,
           CASE WHEN kind = 'purchase' THEN unit_cost END, CASE WHEN kind = 'purchase' THEN unit_cost END,
           CASE WHEN kind = 'purchase' THEN DATE '1970-01-01' + CAST(floor((epoch(posted_at) + 25200) / 86400) AS INTEGER) END,
           CASE WHEN kind = 'nrv' THEN round(nrv_unit, 2) END, CASE WHEN kind = 'sale' THEN target_margin END,
           CASE WHEN kind = 'sale' THEN coalesce(vat_rate, 0) END, posted_at
    FROM lg),
sq AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY o1, k1, k2 NULLS FIRST, k3, k4, row_id) AS pos FROM ev),
ai AS (SELECT product_id, pos, row_id, kind, quantity,
              row_number() OVER (PARTITION BY product_id ORDER BY pos) AS n
       FROM sq WHERE kind IN ('lot', 'purchase', 'sale')),
r(product_id, n, stock, row_id, admitted, available) AS (
    SELECT DISTINCT product_id, CAST(0 AS BIGINT), CAST(0 AS DECIMAL(38,3)), CAST(NULL AS VARCHAR),
           CAST(NULL AS BOOLEAN), CAST(NULL AS DECIMAL(38,3))
    FROM ai
    UNION ALL
    SELECT a.product_id, a.n,
           CASE WHEN a.kind <> 'sale' THEN r.stock + a.quantity
                WHEN a.quantity <= r.stock THEN r.stock - a.quantity ELSE r.stock END,
           a.row_id,
           CASE WHEN a.kind = 'sale' THEN a.quantity <= r.stock END,
           CASE WHEN a.kind = 'sale' AND a.quantity > r.stock THEN r.stock END
    FROM r JOIN ai a ON a.product_id = r.product_id AND a.n = r.n + 1),
dec AS (SELECT sq.*, r.admitted, r.available FROM sq LEFT JOIN r ON r.product_id = sq.product_id AND r.row_id = sq.row_id),
ps AS (SELECT *,
              sum(CASE WHEN kind IN ('lot', 'purchase') THEN quantity ELSE 0 END)
                  OVER (PARTITION BY product_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_in,
              sum(CASE WHEN kind = 'sale' AND admitted THEN quantity ELSE 0 END)
                  OVER (PARTITION BY product_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_out
       FROM dec),
lots AS (SELECT product_id, row_id AS lot_id, pos, purchase_date, quantity AS q, quantity_in, unit_cost, carry0, cum_in
         FROM ps WHERE kind IN ('lot', 'purchase')),
sales AS (SELECT product_id, row_id AS sale_id, pos, quantity AS q, cum_out, target_margin, vat_rate, posted_at
          FROM ps WHERE kind = 'sale' AND admitted),
nrvs AS (SELECT product_id, row_id AS nrv_id, pos, nrv_unit, cum_out AS out_before FROM ps WHERE kind = 'nrv'),
alloc AS (
    SELECT s.sale_id, l.lot_id, s.product_id, l.purchase_date,
           least(l.cum_in, s.cum_out) - greatest(l.cum_in - l.q, s.cum_out - s.q) AS quantity,
           l.unit_cost,
           (SELECT arg_max(n.nrv_unit, n.pos) FROM nrvs n
            WHERE n.product_id = s.product_id AND n.pos > l.pos AND n.pos < s.pos) AS last_nrv,
           l.carry0
    FROM sales s JOIN lots l ON l.product_id = s.product_id AND l.cum_in > s.cum_out - s.q
                            AND l.cum_in - l.q < s.cum_out),
alloc2 AS (SELECT *, CASE WHEN last_nrv IS NULL THEN carry0 ELSE least(unit_cost, last_nrv) END AS carrying_unit_cost
           FROM alloc),
costed AS (
    SELECT s.sale_id AS command_id, s.product_id, s.q AS quantity, s.target_margin, s.vat_rate, s.posted_at,
           CAST(round(sum(a.quantity * a.carrying_unit_cost), 2) AS DECIMAL(16,2)) AS cogs
    FROM sales s JOIN alloc2 a ON a.sale_id = s.sale_id
    GROUP BY s.sale_id, s.product_id, s.q, s.target_margin, s.vat_rate, s.posted_at),
priced AS (
    SELECT c.*, CAST(coalesce(pr.selling_price_override,
              100 * ((CAST(round(c.cogs * 100) AS HUGEINT) * 100000
                      + 100 * CAST(round(c.quantity * 1000) AS HUGEINT) * (10000 - CAST(round(c.target_margin * 10000) AS HUGEINT)) - 1)
                     // (100 * CAST(round(c.quantity * 1000) AS HUGEINT) * (10000 - CAST(round(c.target_margin * 10000) AS HUGEINT)))))
              AS DECIMAL(16,2)) AS unit_price
    FROM costed c LEFT JOIN (SELECT DISTINCT ON (id) id, selling_price_override FROM products ORDER BY id) pr
         ON pr.id = c.product_id),
final AS (
    SELECT *, CAST(round(unit_price * quantity, 2) AS DECIMAL(16,2)) AS subtotal FROM priced)
SELECT row_id AS command_id, product_id, quantity, admitted, CAST(available AS DECIMAL(14,3)) AS available
FROM dec WHERE kind = 'sale'
