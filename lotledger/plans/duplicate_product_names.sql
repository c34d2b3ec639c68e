-- Products sharing a name once case and outer spaces are ignored.
WITH k AS (SELECT id, lower(trim(name)) AS name_key, is_active FROM products),
g AS (SELECT name_key, count(*) AS group_size, min(id) AS first_id FROM k GROUP BY name_key HAVING count(*) > 1)
SELECT k.id AS product_id, k.name_key, g.group_size, k.is_active, g.first_id
FROM k JOIN g USING (name_key)
