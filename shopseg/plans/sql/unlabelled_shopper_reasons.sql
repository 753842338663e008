-- unlabelled_shopper_reasons: DuckDB SQL over the input tables, registered as views under their names.
WITH labels AS (
  SELECT DISTINCT member_card, store_code FROM {{customer_labels_no_noise}} WHERE label IS NOT NULL
),
scored AS (
  SELECT DISTINCT member_card, store_code FROM {{customer_value}}
)
SELECT s.period_type, CASE WHEN s.member_card IS NULL THEN 'no_card' WHEN s.store_code LIKE '9%' OR s.store_code = '353' THEN 'excluded_store'
                           WHEN v.member_card IS NULL THEN 'not_scored' ELSE 'no_segment' END AS reason, count(*) AS shoppers
FROM {{period_shoppers}} s
LEFT JOIN scored v ON v.member_card = s.member_card AND v.store_code = s.store_code
LEFT JOIN labels l ON l.member_card = s.member_card AND l.store_code = s.store_code
WHERE l.member_card IS NULL GROUP BY ALL
