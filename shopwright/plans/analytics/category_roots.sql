WITH RECURSIVE descent AS (
    SELECT cat_id, cat_pai IS NULL AS rooted, cat_id AS top, 0 AS steps, cat_nome AS names
    FROM categoria
    WHERE cat_pai IS NULL OR cat_pai NOT IN (SELECT cat_id FROM categoria)
    UNION ALL
    SELECT child.cat_id, rooted, top, steps + 1, names || ' > ' || child.cat_nome
    FROM descent JOIN categoria AS child ON child.cat_pai = descent.cat_id
)
SELECT cat_id AS category_id,
       CASE rooted WHEN true THEN 'rooted' WHEN false THEN 'dangling' ELSE 'cycle' END AS state,
       CASE WHEN rooted THEN top END AS root_id,
       CASE WHEN rooted THEN steps END AS depth,
       CASE WHEN rooted THEN names END AS path
FROM categoria LEFT JOIN descent USING (cat_id)
