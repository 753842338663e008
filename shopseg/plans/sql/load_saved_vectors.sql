-- load_saved_vectors: DuckDB SQL over the input tables, registered as views under their names.
SELECT DISTINCT model, token, vec FROM saved_vectors
WHERE ((model = 'brand_family' AND len(vec) = 32) OR (model = 'family' AND len(vec) = 8))
  AND NOT list_bool_or(list_transform(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
  AND token IS NOT NULL AND token <> ''
