-- discount_deciles_by_city: DuckDB SQL over the input tables, registered as views under their names.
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
tickets AS (
  SELECT member_card, city_code, store_code, CAST(count(DISTINCT ticket_id) AS INTEGER) AS ticket_num
  FROM sl GROUP BY member_card, city_code, store_code
),
stats AS (
  SELECT *, total_num / tickets_num AS unit_quantity, log10(member_card_num + 1) AS disc_weight FROM (
    SELECT city_code, item_id, max(price) AS max_price, count(DISTINCT ticket_id) AS tickets_num,
           count(DISTINCT member_card) AS member_card_num, sum(sales_qty) AS total_num
    FROM sl GROUP BY city_code, item_id)
),
disc AS (
  SELECT DISTINCT l.member_card, l.city_code, l.store_code, l.ticket_id, l.item_id, l.dept_code,
         CASE WHEN l.price IS NOT NULL AND s.max_price IS NOT NULL AND s.max_price <> 0 THEN 1 - l.price / s.max_price END AS disc_amplitude,
         l.sales_qty AS quantity
  FROM sl l LEFT JOIN stats s ON s.city_code = l.city_code AND s.item_id = l.item_id
),
vd AS (
  SELECT member_card, store_code, sum(w * disc_amplitude) / nullif(sum(w), 0) AS value_d FROM (
    SELECT d.*, s.disc_weight * pow(d.quantity / s.unit_quantity, 2) AS w
    FROM disc d LEFT JOIN stats s ON s.city_code = d.city_code AND s.item_id = d.item_id)
  GROUP BY member_card, store_code
)
SELECT member_card, city_code, store_code, ticket_num, value_d,
  CASE WHEN rd IS NULL OR kd = 0 THEN NULL ELSE ((10 * kd + md - 2) // (md - 1)) / 10.0 END AS d_score
FROM (SELECT *, rank() OVER (PARTITION BY city_code ORDER BY rd ASC NULLS LAST) - 1 AS kd, count(rd) OVER (PARTITION BY city_code) AS md
      FROM (SELECT t.*, d.value_d, round(d.value_d, 9) AS rd FROM tickets t
            LEFT JOIN vd d ON d.member_card = t.member_card AND d.store_code = t.store_code
            WHERE t.store_code NOT LIKE '9%' AND t.store_code <> '353'))
