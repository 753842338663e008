-- family_pleasure_scores: DuckDB SQL over the input tables, registered as views under their names.
WITH fam AS (
  SELECT dept_code || class_code AS family_code, family_name, family_chn_name FROM family_master
),
units AS (
  SELECT model, token, CASE WHEN n = 0 THEN vec ELSE list_transform(vec, lambda x: x / n) END AS unit
  FROM (SELECT *, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS n FROM saved_vectors)
),
axes AS (
  SELECT axis, position, avg(value) AS value FROM (
    SELECT axis, generate_subscripts(u, 1) - 1 AS position, unnest(u) AS value FROM (
      SELECT axis, CASE WHEN n = 0 THEN d ELSE list_transform(d, lambda x: x / n) END AS u FROM (
        SELECT axis, d, sqrt(list_sum(list_transform(d, lambda x: x * x))) AS n FROM (
          SELECT a.axis, list_transform(range(1, len(h.unit) + 1), lambda i: h.unit[i] - l.unit[i]) AS d
          FROM anchor_pairs a
          JOIN units l ON l.token = a.low AND l.model = CASE a.axis WHEN 'premium' THEN 'brand_family' WHEN 'pleasure' THEN 'family' END
          JOIN units h ON h.token = a.high AND h.model = CASE a.axis WHEN 'premium' THEN 'brand_family' WHEN 'pleasure' THEN 'family' END))))
  GROUP BY axis, position
),
axis_vec AS (
  SELECT axis, list(value ORDER BY position) AS av FROM axes GROUP BY axis
),
pscore AS (
  SELECT family, score, CASE WHEN max(score) OVER () > min(score) OVER ()
                             THEN (score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ()) END AS n_score
  FROM (SELECT u.token AS family, list_dot_product(a.av, u.unit) AS score
        FROM units u JOIN axis_vec a ON a.axis = 'pleasure' WHERE u.model = 'family')
),
fps AS (
  SELECT f.family_code, f.family_name, f.family_chn_name AS family_name_cn,
         CASE WHEN p.family IS NULL THEN 0.0 ELSE p.n_score END AS n_score,
         CASE WHEN p.family IS NULL THEN 0.0 ELSE p.score END AS score
  FROM fam f LEFT JOIN pscore p ON p.family = regexp_replace(f.family_chn_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
)
SELECT * FROM fps
