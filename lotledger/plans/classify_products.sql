-- Flower family of each product from ordered substring rules on "category name" (lower case);
-- roses also get a colour variant from the name alone.
WITH t AS (SELECT id, lower(category) || ' ' || lower(name) AS txt, lower(name) AS lname FROM products),
f AS (SELECT id, lname,
        CASE WHEN contains(txt, 'eucaly') OR contains(txt, 'daun') OR contains(txt, 'foliage') THEN 'foliage'
             WHEN contains(txt, 'sunflower') OR contains(txt, 'matahari') THEN 'sunflower'
             WHEN contains(txt, 'aster') THEN 'aster'
             WHEN contains(txt, 'carnation') OR contains(txt, 'anyelir') THEN 'carnation'
             WHEN contains(txt, 'hydrangea') THEN 'hydrangea'
             WHEN contains(txt, 'krisna') OR contains(txt, 'krisan') OR contains(txt, 'chrysanthemum') THEN 'chrysanthemum'
             WHEN contains(txt, 'lily') OR contains(txt, 'lili') THEN 'lily'
             WHEN contains(txt, 'mawar') OR contains(txt, 'rose') THEN 'rose'
             WHEN contains(txt, 'peony') OR contains(txt, 'peoni') THEN 'peony'
             WHEN contains(txt, 'filler') OR contains(txt, 'pikok') THEN 'filler'
             WHEN contains(txt, 'tulip') THEN 'tulip'
             ELSE 'default' END AS family
      FROM t)
SELECT id AS product_id, family,
       CASE WHEN family = 'rose' THEN
            CASE WHEN contains(lname, 'white') OR contains(lname, 'putih') THEN 'white'
                 WHEN contains(lname, 'pink') OR contains(lname, 'soft') THEN 'pink' END END AS variant
FROM f
