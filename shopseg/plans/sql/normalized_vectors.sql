-- normalized_vectors: DuckDB SQL over the input tables, registered as views under their names.
WITH units AS (
  SELECT model, token, CASE WHEN n = 0 THEN vec ELSE list_transform(vec, lambda x: x / n) END AS unit
  FROM (SELECT *, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS n FROM saved_vectors)
)
SELECT * FROM units
