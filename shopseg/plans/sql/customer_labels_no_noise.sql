-- customer_labels_no_noise: DuckDB SQL over the input tables, registered as views under their names.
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
amp AS (
  SELECT u.token AS brand_family_, list_dot_product(a.av, u.unit) AS amplitude
  FROM units u JOIN axis_vec a ON a.axis = 'premium' WHERE u.model = 'brand_family'
),
itemf AS (
  SELECT c.item_id, c.brand_family_, coalesce(a.amplitude, 0.0) AS amplitude
  FROM catalog c LEFT JOIN amp a ON a.brand_family_ = translate(regexp_replace(c.brand_family_, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '''",', '')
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
),
vf AS (
  SELECT member_card, store_code, sum(wx) / sum(w) AS value_f FROM (
    SELECT DISTINCT lp.pool_id, lp.store_code, lp.ticket_id, lp.item_id, lp.member_card, w.weight * i.amplitude AS wx, w.weight AS w
    FROM lp JOIN itemf i ON lp.item_id = i.item_id
    LEFT JOIN bfw w ON w.pool_id = lp.pool_id AND w.brand_family = i.brand_family_)
  GROUP BY member_card, store_code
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
),
cv AS (
  SELECT t.member_card, t.city_code, t.store_code, f.value_f, d.value_d, p.value_p, t.ticket_num
  FROM tickets t
  LEFT JOIN vd d ON d.member_card = t.member_card AND d.store_code = t.store_code
  LEFT JOIN vf f ON f.member_card = t.member_card AND f.store_code = t.store_code
  LEFT JOIN vp p ON p.member_card = t.member_card AND p.store_code = t.store_code
),
dec AS (
  SELECT member_card, city_code, store_code, ticket_num, value_d, value_f, value_p,
         CASE WHEN rd IS NULL OR kd = 0 THEN NULL ELSE ((10 * kd + md - 2) // (md - 1)) / 10.0 END AS d_score,
         CASE WHEN rf IS NULL OR kf = 0 THEN NULL ELSE ((10 * kf + mf - 2) // (mf - 1)) / 10.0 END AS f_score,
         CASE WHEN rp IS NULL OR kp = 0 THEN NULL ELSE ((10 * kp + mp - 2) // (mp - 1)) / 10.0 END AS p_score
  FROM (SELECT *,
          rank() OVER (PARTITION BY city_code ORDER BY rd ASC NULLS LAST) - 1 AS kd, count(rd) OVER (PARTITION BY city_code) AS md,
          rank() OVER (PARTITION BY city_code ORDER BY rf ASC NULLS LAST) - 1 AS kf, count(rf) OVER (PARTITION BY city_code) AS mf,
          rank() OVER (PARTITION BY city_code ORDER BY rp ASC NULLS LAST) - 1 AS kp, count(rp) OVER (PARTITION BY city_code) AS mp
        FROM (SELECT *, round(value_d, 9) AS rd, round(value_f, 9) AS rf, round(value_p, 9) AS rp FROM cv
              WHERE store_code NOT LIKE '9%' AND store_code <> '353'))
),
flags AS (
  SELECT member_card, city_code, store_code, ticket_num, d_score, f_score, p_score,
         CASE WHEN res IS NULL OR 1 - res < 0 OR 1 - res > 1 THEN 0.0 ELSE 1 - res END AS s_score,
         CASE WHEN qr IS NULL OR qr < 0 OR qr > 1 THEN 0.0 ELSE qr END AS q_score,
         coalesce(res <= 1, false) AS smart_shopper, coalesce(value_d > 0.75, false) AS bargain,
         coalesce(value_f > 0.75, false) AS finest, coalesce(p_score >= 0.75, false) AS pleasure,
         coalesce(d_score <= cut, false) AS quick
  FROM (SELECT *,
          pow(((f_score - 1) * cos(pi() / 4) + (d_score - 0.05) * sin(pi() / 4)) / 0.25, 2)
            + pow(((f_score - 1) * sin(pi() / 4) - (d_score - 0.05) * cos(pi() / 4)) / 0.6, 2) AS res,
          0.75 - 1.7 * p_score AS cut,
          1 - d_score / nullif(0.75 - 1.7 * p_score, 0) AS qr
        FROM dec)
),
labels AS (
  SELECT *, CASE
      WHEN smart_shopper AND s_score IS NOT NULL AND (p_score IS NULL OR s_score > p_score) AND (q_score IS NULL OR s_score >= q_score) THEN 'smart'
      WHEN finest AND f_score IS NOT NULL AND (q_score IS NULL OR f_score > q_score) AND (p_score IS NULL OR f_score > p_score)
           AND (d_score IS NULL OR f_score > d_score) THEN 'finest'
      WHEN bargain AND d_score IS NOT NULL AND (p_score IS NULL OR d_score >= p_score) AND (f_score IS NULL OR d_score >= f_score) THEN 'bargain'
      WHEN quick AND q_score IS NOT NULL AND (p_score IS NULL OR q_score >= p_score) THEN 'quick'
      WHEN pleasure AND p_score IS NOT NULL THEN 'pleasure' END AS label
  FROM flags
)
SELECT * FROM labels
