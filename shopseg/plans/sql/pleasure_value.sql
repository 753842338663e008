-- pleasure_value: DuckDB SQL over the input tables, registered as views under their names.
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
units AS (
  SELECT model, token, CASE WHEN n = 0 THEN vec ELSE list_transform(vec, lambda x: x / n) END AS unit
  FROM (SELECT *, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS n FROM saved_vectors)
),
axes AS (
  SELECT axis, position, avg(value) AS value FROM (
    SELECT axis, generate_subscripts(u, 1) - 1 AS position, unnest(u) AS value FROM (
      SELECT axis, CASE WHEN n = 0 THEN d ELSE list_transform(d, lambda x: x / n) END AS u FROM (
        SELECT axis, d, sqrt(list_sum(list_transform(d, lambda x: x * x))) AS n FROM (
          SELECT a.axis, list_transform(range(1, len(h.unit) + 1), lambda i: h.unit[i] - l.unit[i]) AS d
          FROM anchor_pairs a
          JOIN units l ON l.token = a.low AND l.model = CASE a.axis WHEN 'premium' THEN 'brand_family' WHEN 'pleasure' THEN 'family' END
          JOIN units h ON h.token = a.high AND h.model = CASE a.axis WHEN 'premium' THEN 'brand_family' WHEN 'pleasure' THEN 'family' END))))
  GROUP BY axis, position
),
axis_vec AS (
  SELECT axis, list(value ORDER BY position) AS av FROM axes GROUP BY axis
),
pscore AS (
  SELECT family, score, CASE WHEN max(score) OVER () > min(score) OVER ()
                             THEN (score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ()) END AS n_score
  FROM (SELECT u.token AS family, list_dot_product(a.av, u.unit) AS score
        FROM units u JOIN axis_vec a ON a.axis = 'pleasure' WHERE u.model = 'family')
),
fps AS (
  SELECT f.family_code, f.family_name, f.family_chn_name AS family_name_cn,
         CASE WHEN p.family IS NULL THEN 0.0 ELSE p.n_score END AS n_score,
         CASE WHEN p.family IS NULL THEN 0.0 ELSE p.score END AS score
  FROM fam f LEFT JOIN pscore p ON p.family = regexp_replace(f.family_chn_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
),
stats AS (
  SELECT *, total_num / tickets_num AS unit_quantity, log10(member_card_num + 1) AS disc_weight FROM (
    SELECT city_code, item_id, max(price) AS max_price, count(DISTINCT ticket_id) AS tickets_num,
           count(DISTINCT member_card) AS member_card_num, sum(sales_qty) AS total_num
    FROM sl GROUP BY city_code, item_id)
),
invq AS (
  SELECT p.pool_id, s.item_id, sum(1.0 / s.unit_quantity) AS inv FROM stats s JOIN pools p ON p.city_code = s.city_code
  GROUP BY p.pool_id, s.item_id
),
vp AS (
  SELECT member_card, store_code, sum(w * n_score) / nullif(sum(w), 0) AS value_p FROM (
    SELECT x.*, x.sales_qty * q.inv AS w FROM (
      SELECT DISTINCT lp.pool_id, lp.member_card, lp.store_code, lp.dept_code, lp.family_code, lp.item_brand, lp.item_id,
             lp.ticket_id, f.n_score, lp.sales_qty
      FROM lp JOIN (SELECT DISTINCT family_code, n_score FROM fps WHERE n_score IS NOT NULL) f ON lp.family_code = f.family_code) x
    LEFT JOIN invq q ON q.pool_id = x.pool_id AND q.item_id = x.item_id)
  GROUP BY member_card, store_code
)
SELECT * FROM vp
