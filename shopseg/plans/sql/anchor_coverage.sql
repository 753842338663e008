-- anchor_coverage: DuckDB SQL over the input tables, registered as views under their names.
SELECT axis, low, high,
  EXISTS (SELECT 1 FROM saved_vectors v WHERE v.token = a.low AND v.model = CASE a.axis WHEN 'premium' THEN 'brand_family' WHEN 'pleasure' THEN 'family' END) AS low_found,
  EXISTS (SELECT 1 FROM saved_vectors v WHERE v.token = a.high AND v.model = CASE a.axis WHEN 'premium' THEN 'brand_family' WHEN 'pleasure' THEN 'family' END) AS high_found
FROM (SELECT DISTINCT axis, low, high FROM anchor_pairs) a
