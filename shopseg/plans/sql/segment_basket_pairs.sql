-- segment_basket_pairs: DuckDB SQL over the input tables, registered as views under their names.
WITH own AS (
  SELECT member_card, store_code, arg_min(label, list_position(['smart', 'finest', 'bargain', 'quick', 'pleasure'], label)) AS label
  FROM {{customer_labels_no_noise}} WHERE label IS NOT NULL GROUP BY ALL
),
held AS (
  SELECT DISTINCT coalesce(o.label, 'others') AS label, l.member_card, l.store_code, l.ticket_id, l.family_code
  FROM {{eligible_receipt_lines}} l LEFT JOIN own o ON o.member_card = l.member_card AND o.store_code = l.store_code
),
totals AS (
  SELECT label, count(DISTINCT (member_card, store_code, ticket_id)) AS n FROM held GROUP BY label
),
single AS (
  SELECT label, family_code, count(*) AS n FROM held WHERE family_code IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT a.label, a.family_code AS family_a, b.family_code AS family_b, count(*) AS baskets
  FROM held a JOIN held b USING (label, member_card, store_code, ticket_id) WHERE a.family_code < b.family_code GROUP BY ALL
)
SELECT p.*, p.baskets * CAST(t.n AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN totals t ON t.label = p.label
JOIN single a ON a.label = p.label AND a.family_code = p.family_a
JOIN single b ON b.label = p.label AND b.family_code = p.family_b
