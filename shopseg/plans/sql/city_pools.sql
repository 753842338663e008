-- city_pools: DuckDB SQL over the input tables, registered as views under their names.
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
)
SELECT * FROM pools
