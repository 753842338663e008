-- brand_family_token_coverage: DuckDB SQL over the input tables, registered as views under their names.
WITH lines AS (
  SELECT l.ticket_id, l.store_code, l.territory_code, l.city_code, l.trxn_time, l.month_key,
         CAST(dayofweek(l.trxn_time) + 1 AS INTEGER) AS day_of_week, strftime(l.trxn_time, '%H:%M:%S') AS time_of_day,
         l.item_id, l.sub_id, l.dept_code, l.family_code, l.member_card, l.selling_price, l.sales_qty, l.coupon_disc,
         l.promo_disc, l.mpsp_disc, l.ext_amt, l.sales_amt, i.item_brand, i.item_brand_en, i.item_desc,
         l.sales_amt / l.sales_qty AS price, l.date_key
  FROM receipt_lines l LEFT JOIN item_master i ON l.item_id = i.item_id
  WHERE l.member_account IS NOT NULL AND l.member_card IS NOT NULL AND l.dept_code IS NOT NULL AND l.dept_code <> '22'
    AND l.bp_flag IS NULL AND l.sales_qty > 0 AND l.pos_group IS NOT NULL AND l.pos_group <> 9
    AND l.trxn_date >= DATE '2025-01-01' AND l.trxn_date < DATE '2026-01-01'
),
fam AS (
  SELECT dept_code || class_code AS family_code, family_name, family_chn_name FROM family_master
),
fnames AS (
  SELECT DISTINCT family_code, family_chn_name FROM fam WHERE family_code IS NOT NULL
),
base_items AS (
  SELECT DISTINCT l.item_id, l.item_brand, l.item_desc, l.family_code, f.family_chn_name
  FROM (SELECT DISTINCT item_id, item_brand, item_desc, family_code FROM lines
        WHERE item_desc IS NOT NULL AND family_code IS NOT NULL) l
  LEFT JOIN fnames f ON l.family_code = f.family_code
),
brands AS (
  SELECT family_code, prefix2,
         CASE WHEN min(length(item_desc)) >= 3 AND min(prefix3) = max(prefix3) THEN min(prefix3) ELSE prefix2 END AS brand_
  FROM (SELECT family_code, item_desc, substring(item_desc, 1, 2) AS prefix2, substring(item_desc, 1, 3) AS prefix3 FROM base_items)
  GROUP BY family_code, prefix2
),
catalog AS (
  SELECT b.item_id, b.item_brand, b.item_desc, b.family_code, b.family_chn_name,
         b.item_brand || '_' || b.family_chn_name AS brand_family, br.brand_,
         (CASE WHEN b.item_brand IS NULL OR b.item_brand = '' THEN br.brand_ ELSE b.item_brand END) || '_' || b.family_chn_name AS brand_family_
  FROM base_items b LEFT JOIN brands br ON br.family_code = b.family_code AND br.prefix2 = substring(b.item_desc, 1, 2)
)
SELECT k.brand_family_, k.token, k.items,
  EXISTS (SELECT 1 FROM saved_vectors v WHERE v.model = 'brand_family' AND v.token = k.token) AS has_vector
FROM (SELECT brand_family_, translate(regexp_replace(brand_family_, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '''",', '') AS token, count(DISTINCT item_id) AS items
      FROM catalog WHERE brand_family_ IS NOT NULL GROUP BY brand_family_) k
