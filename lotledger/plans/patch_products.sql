-- Every product after its accepted edit requests, applied in (requested_at, patch_id) order;
-- a patch is accepted or refused on its own, so the last accepted value of each key wins.
WITH pt AS (SELECT * FROM ledger_patches WHERE target_type = 'product'),
prod AS (SELECT DISTINCT ON (id) * FROM products ORDER BY id),
used AS (SELECT DISTINCT product_id FROM ledger_entries WHERE product_id IS NOT NULL),
j AS (SELECT pt.*, pr.id AS pid, coalesce(pr.is_active, false) AS act, pr.unit AS cur_unit,
             u.product_id IS NOT NULL AS locked
      FROM pt LEFT JOIN prod pr ON pr.id = pt.target_id LEFT JOIN used u ON u.product_id = pt.target_id),
v AS (SELECT *,
        map_extract_value(changes, 'name') AS v_name, map_extract_value(changes, 'category') AS v_category,
        map_extract_value(changes, 'unit') AS v_unit,
        TRY_CAST(trim(map_extract_value(changes, 'reorder_level')) AS DECIMAL(38,10)) AS v_reorder,
        TRY_CAST(trim(map_extract_value(changes, 'target_margin')) AS DECIMAL(38,10)) AS v_margin,
        map_extract_value(changes, 'selling_price_override') AS v_price_raw,
        TRY_CAST(trim(map_extract_value(changes, 'selling_price_override')) AS DECIMAL(38,10)) AS v_price
      FROM j),
c AS (SELECT *,
        cardinality(changes) > 0 AND pid IS NOT NULL AND act
        AND len(list_filter(map_keys(changes), lambda x: x NOT IN ('name', 'category', 'unit', 'reorder_level',
                                                                   'target_margin', 'selling_price_override'))) = 0
        AND (NOT map_contains(changes, 'name') OR coalesce(length(trim(v_name)) BETWEEN 1 AND 120, false))
        AND (NOT map_contains(changes, 'category') OR coalesce(length(trim(v_category)) BETWEEN 1 AND 80, false))
        AND (NOT map_contains(changes, 'unit') OR (coalesce(length(trim(v_unit)) BETWEEN 1 AND 30, false)
                                                  AND NOT (locked AND trim(v_unit) IS DISTINCT FROM cur_unit)))
        AND (NOT map_contains(changes, 'reorder_level') OR coalesce(v_reorder >= 0 AND v_reorder <= 1000000, false))
        AND (NOT map_contains(changes, 'target_margin') OR coalesce(v_margin > 0 AND v_margin < 0.9, false))
        AND (NOT map_contains(changes, 'selling_price_override') OR v_price_raw IS NULL
             OR coalesce(v_price > 0 AND v_price <= 1000000000000, false)) AS accepted
      FROM v),
last AS (SELECT target_id, CAST(count(*) FILTER (WHERE accepted) AS INTEGER) AS applied,
           arg_max({'v': trim(v_name)}, (requested_at, patch_id)) FILTER (WHERE accepted AND map_contains(changes, 'name')) AS n,
           arg_max({'v': trim(v_category)}, (requested_at, patch_id)) FILTER (WHERE accepted AND map_contains(changes, 'category')) AS cat,
           arg_max({'v': trim(v_unit)}, (requested_at, patch_id)) FILTER (WHERE accepted AND map_contains(changes, 'unit')) AS un,
           arg_max({'v': CAST(round(v_reorder, 3) AS DECIMAL(14,3))}, (requested_at, patch_id))
               FILTER (WHERE accepted AND map_contains(changes, 'reorder_level')) AS rl,
           arg_max({'v': CAST(round(v_margin, 4) AS DECIMAL(5,4))}, (requested_at, patch_id))
               FILTER (WHERE accepted AND map_contains(changes, 'target_margin')) AS tm,
           arg_max({'v': CAST(round(v_price, 2) AS DECIMAL(16,2))}, (requested_at, patch_id))
               FILTER (WHERE accepted AND map_contains(changes, 'selling_price_override')) AS sp
         FROM c GROUP BY target_id)
SELECT p.id, CASE WHEN l.n IS NOT NULL THEN l.n.v ELSE p.name END AS name,
       CASE WHEN l.cat IS NOT NULL THEN l.cat.v ELSE p.category END AS category,
       CASE WHEN l.un IS NOT NULL THEN l.un.v ELSE p.unit END AS unit,
       CASE WHEN l.rl IS NOT NULL THEN l.rl.v ELSE p.reorder_level END AS reorder_level,
       CASE WHEN l.tm IS NOT NULL THEN l.tm.v ELSE p.target_margin END AS target_margin,
       CASE WHEN l.sp IS NOT NULL THEN l.sp.v ELSE p.selling_price_override END AS selling_price_override,
       p.is_active, p.created_at, coalesce(l.applied, 0) AS patches_applied
FROM products p LEFT JOIN last l ON l.target_id = p.id
