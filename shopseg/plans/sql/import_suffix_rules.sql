-- import_suffix_rules: DuckDB SQL over the input tables, registered as views under their names.
WITH fam AS (
  SELECT dept_code || class_code AS family_code, family_name, family_chn_name FROM family_master
),
lines AS (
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
)
SELECT * FROM rules
