-- percentile_cut_trial: DuckDB SQL over the input tables, registered as views under their names.
WITH ranked AS (
  SELECT member_card, city_code, store_code, rd, rf, rank() OVER (ORDER BY rd NULLS LAST) - 1 AS kd, count(rd) OVER () AS md,
         rank() OVER (ORDER BY rf NULLS LAST) - 1 AS kf, count(rf) OVER () AS mf
  FROM (SELECT *, round(value_d, 9) AS rd, round(value_f, 9) AS rf FROM {{decile_scores}})
),
trial AS (
  SELECT percentile, l.label AS base, l.* EXCLUDE (bargain, finest, label),
         r.rd IS NOT NULL AND r.kd * 100 > percentile * (r.md - 1) AS bargain, r.rf IS NOT NULL AND r.kf * 100 > percentile * (r.mf - 1) AS finest
  FROM {{customer_labels_no_noise}} l JOIN ranked r USING (member_card, city_code, store_code), range(50, 100, 5) t(percentile)
),
labelled AS (
  SELECT percentile, base, CASE
      WHEN smart_shopper AND (p_score IS NULL OR s_score > p_score) AND s_score >= q_score THEN 'smart'
      WHEN finest AND f_score IS NOT NULL AND f_score > q_score AND (p_score IS NULL OR f_score > p_score) AND (d_score IS NULL OR f_score > d_score) THEN 'finest'
      WHEN bargain AND d_score IS NOT NULL AND (p_score IS NULL OR d_score >= p_score) AND (f_score IS NULL OR d_score >= f_score) THEN 'bargain'
      WHEN quick AND (p_score IS NULL OR q_score >= p_score) THEN 'quick'
      WHEN pleasure THEN 'pleasure' END AS label
  FROM trial
)
SELECT CAST(percentile AS INTEGER) AS percentile, coalesce(label, 'none') AS label, count(*) AS pairs,
       count(*) FILTER (label IS DISTINCT FROM base) AS moved
FROM labelled GROUP BY percentile, label
