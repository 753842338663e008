-- brand_family_rarity_weights: DuckDB SQL over the input tables, registered as views under their names.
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
sl AS (
  SELECT * FROM lines WHERE city_code IS NOT NULL
),
pools AS (
  SELECT city_code, CAST(floor((row_number() OVER (ORDER BY city_code) - 1) / 1) AS INTEGER) AS pool_id
  FROM (SELECT DISTINCT city_code FROM sl)
),
lp AS (
  SELECT l.*, p.pool_id FROM sl l JOIN pools p ON p.city_code = l.city_code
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
),
dept AS (
  SELECT dept_id, dept_cd, dept_nm_lcl, dept_nm_en, div_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dept_cd ORDER BY date_key DESC, dept_id DESC) AS rn FROM dept_history
  ) WHERE rn = 1
),
sold AS (
  SELECT DISTINCT f.family_code, f.family_chn_name, d.dept_nm_lcl
  FROM fam f JOIN (SELECT DISTINCT family_code, dept_code FROM lines) s ON f.family_code = s.family_code
  JOIN dept d ON s.dept_code = d.dept_cd
),
rules AS (
  SELECT DISTINCT split_part(c, '进口', 2) AS suffix, dept_nm_lcl FROM (
    SELECT regexp_replace(family_chn_name, '(?s)[(|（].*[)|）]', '') AS c, dept_nm_lcl FROM sold WHERE contains(family_chn_name, '进口')
  ) WHERE contains(c, '进口') AND split_part(c, '进口', 2) NOT IN ('水', '食品', '茶')
),
canon AS (
  SELECT family_code, family_chn_name, dept_nm_lcl,
         coalesce(CASE WHEN ends_with(c, '猪肉') THEN '猪肉' WHEN ends_with(c, '鸡肉') THEN '鸡肉'
                       WHEN ends_with(c, '羊肉') THEN '羊肉' WHEN ends_with(c, '牛肉') THEN '牛肉' END,
                  dept_nm_lcl || '|' || suf, family_chn_name) AS new_family_name
  FROM (SELECT s.family_code, s.family_chn_name, s.dept_nm_lcl, s.c, arg_max(r.suffix, length(r.suffix)) AS suf
        FROM (SELECT *, regexp_replace(family_chn_name, '(?s)[(|（].*[)|）]', '') AS c FROM sold) s
        LEFT JOIN rules r ON r.dept_nm_lcl = s.dept_nm_lcl AND ends_with(s.c, r.suffix)
        GROUP BY s.family_code, s.family_chn_name, s.dept_nm_lcl, s.c)
),
merged AS (
  SELECT c.*, k.new_family_name FROM catalog c LEFT JOIN canon k ON c.family_code = k.family_code
),
bfw AS (
  SELECT pool_id, brand_family, count(DISTINCT ticket_id) AS tickets, 1.0 / log10(count(DISTINCT ticket_id) + 1) AS weight
  FROM (SELECT lp.pool_id, lp.ticket_id, m.brand_family_ AS brand_family FROM lp LEFT JOIN merged m ON lp.item_id = m.item_id)
  GROUP BY pool_id, brand_family
)
SELECT * FROM bfw
