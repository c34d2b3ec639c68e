-- Revaluation adjustments after accepted edit requests (description and date only).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
pt AS (SELECT pt.*, t.type AS kind FROM ledger_patches pt JOIN t ON t.id = pt.target_id
       WHERE pt.target_type = 'transaction'),
v AS (SELECT *, map_extract_value(changes, 'description') AS v_desc, map_extract_value(changes, 'occurred_at') AS v_time,
             TRY_CAST(map_extract_value(changes, 'occurred_at') AS DATE) AS v_day,
             regexp_full_match(coalesce(map_extract_value(changes, 'occurred_at'), ''), '\d{4}-\d{2}-\d{2}') AS date_only,
             regexp_matches(coalesce(map_extract_value(changes, 'occurred_at'), ''), '(Z|[+-]\d{2}:?\d{2})$') AS with_offset,
             TRY_CAST(map_extract_value(changes, 'occurred_at') AS TIMESTAMPTZ) AS v_ts
      FROM pt),
w AS (SELECT *, CASE WHEN date_only THEN to_timestamp(epoch(CAST(v_day AS TIMESTAMP)) + 18000)
                     WHEN with_offset THEN v_ts END AS new_time,
             CASE WHEN date_only THEN coalesce(v_day <= DATE '1970-01-01' + CAST(floor((epoch(requested_at) + 25200) / 86400) AS INTEGER), false)
                  ELSE coalesce(with_offset AND v_ts IS NOT NULL AND epoch_us(v_ts) - epoch_us(requested_at) <= 300000000, false)
             END AS time_ok
      FROM v),
c AS (SELECT *,
        cardinality(changes) > 0
        AND len(list_filter(map_keys(changes), lambda x: x NOT IN ('description', 'occurred_at'))) = 0
        AND (NOT map_contains(changes, 'description') OR coalesce(length(trim(v_desc)) BETWEEN 1 AND 240, false))
        AND (NOT map_contains(changes, 'occurred_at') OR time_ok)
         AS accepted
      FROM w WHERE kind = 'adjustment'),
last AS (SELECT target_id, CAST(count(*) FILTER (WHERE accepted) AS INTEGER) AS applied,
           arg_max({'v': trim(v_desc)}, (requested_at, patch_id)) FILTER (WHERE accepted AND map_contains(changes, 'description')) AS d,
           arg_max({'v': new_time}, (requested_at, patch_id)) FILTER (WHERE accepted AND map_contains(changes, 'occurred_at')) AS o,
           arg_max(changes, (requested_at, patch_id)) FILTER (WHERE accepted) AS lastp,
           arg_max({'v': TRY_CAST(trim(map_extract_value(changes, 'unit_price')) AS DECIMAL(38,10))}, (requested_at, patch_id))
               FILTER (WHERE accepted AND map_contains(changes, 'unit_price')) AS up,
           arg_max({'v': CAST(round(TRY_CAST(trim(map_extract_value(changes, 'vat_rate')) AS DECIMAL(38,10)), 5) AS DECIMAL(6,5))}, (requested_at, patch_id))
               FILTER (WHERE accepted AND map_contains(changes, 'vat_rate')) AS vr,
           arg_max({'v': CAST(round(TRY_CAST(trim(map_extract_value(changes, 'amount')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2))}, (requested_at, patch_id))
               FILTER (WHERE accepted AND map_contains(changes, 'amount')) AS am
         FROM c GROUP BY target_id HAVING count(*) FILTER (WHERE accepted) > 0),
f AS (SELECT t.*, l.*, CASE WHEN l.d IS NOT NULL THEN l.d.v ELSE t.description END AS new_desc,
             CASE WHEN l.o IS NOT NULL THEN l.o.v ELSE t.occurred_at END AS new_time
      FROM t JOIN last l ON l.target_id = t.id)
SELECT id, new_desc AS description, new_time AS occurred_at, applied AS patches_applied
FROM f
