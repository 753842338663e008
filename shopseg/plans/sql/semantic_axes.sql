-- semantic_axes: DuckDB SQL over the input tables, registered as views under their names.
WITH units AS (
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
)
SELECT axis, CAST(position AS INTEGER) AS position, value FROM axes
