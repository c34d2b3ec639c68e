-- Validation of incoming commands: one row per distinct command id with its
-- local posting month (UTC+7), sorted reason codes and validity.
WITH c AS (
    SELECT DISTINCT ON (command_id) * FROM ledger_commands ORDER BY command_id
),
p AS (
    SELECT id, bool_or(coalesce(is_active, false)) AS active FROM products GROUP BY id
),
j AS (
    SELECT c.*, p.id IS NOT NULL AS p_exists, coalesce(p.active, false) AS p_active,
           length(trim(c.description)) AS dlen
    FROM c LEFT JOIN p ON c.product_id = p.id
),
r AS (
    SELECT command_id, kind, posted_at,
        list_filter([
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
    FROM j
)
SELECT command_id, kind,
       strftime(DATE '1970-01-01' + CAST(floor((epoch(posted_at) + 25200) / 86400) AS INTEGER), '%Y-%m') AS local_month,
       len(reasons) = 0 AS valid,
       list_sort(reasons) AS reasons
FROM r
