-- premium_axis_price_check: DuckDB SQL over the input tables, registered as views under their names.
WITH priced AS (
  SELECT c.family_chn_name, c.brand_family_, l.sales_amt, l.sales_qty
  FROM (SELECT DISTINCT ON (ticket_id, sub_id) * FROM {{eligible_receipt_lines}} WHERE sales_amt IS NOT NULL) l
  JOIN {{item_detail_catalog}} c ON c.item_id = l.item_id AND c.family_code = l.family_code
  WHERE c.brand_family_ IS NOT NULL
),
families AS (
  SELECT family_chn_name, sum(sales_amt) / sum(sales_qty) AS price FROM priced GROUP BY ALL
),
brands AS (
  SELECT family_chn_name, brand_family_, sum(sales_amt) / sum(sales_qty) AS unit_price FROM priced GROUP BY ALL
)
SELECT b.*, b.unit_price / nullif(f.price, 0) AS price_index, a.amplitude
FROM brands b JOIN families f ON f.family_chn_name = b.family_chn_name
LEFT JOIN {{premium_amplitude}} a ON a.brand_family_ = translate(regexp_replace(b.brand_family_, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '''",', '')
