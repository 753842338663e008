-- cell_totals: DuckDB SQL over the input tables, registered as views under their names.
WITH periods AS (
  SELECT DISTINCT period_type, date_start, date_end FROM (
    SELECT period_type,
      CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL THEN date_start ELSE CASE period_type
        WHEN 'WTD' THEN w WHEN 'MTD' THEN m WHEN 'YTD' THEN y WHEN 'L1W' THEN CAST(w - INTERVAL 7 DAY AS DATE)
        WHEN 'L4W' THEN CAST(w - INTERVAL 28 DAY AS DATE) WHEN 'L1M' THEN CAST(m - INTERVAL 1 MONTH AS DATE)
        WHEN 'L3M' THEN CAST(m - INTERVAL 3 MONTH AS DATE) WHEN 'L6M' THEN CAST(m - INTERVAL 6 MONTH AS DATE)
        WHEN 'L12M' THEN CAST(m - INTERVAL 12 MONTH AS DATE) WHEN 'L1Y' THEN CAST(y - INTERVAL 1 YEAR AS DATE) END END AS date_start,
      CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL THEN date_end ELSE CASE period_type
        WHEN 'WTD' THEN as_of WHEN 'MTD' THEN as_of WHEN 'YTD' THEN as_of WHEN 'L1W' THEN w WHEN 'L4W' THEN w
        WHEN 'L1M' THEN m WHEN 'L3M' THEN m WHEN 'L6M' THEN m WHEN 'L12M' THEN m WHEN 'L1Y' THEN y END END AS date_end
    FROM (SELECT *, CAST(date_trunc('week', as_of) AS DATE) AS w, CAST(date_trunc('month', as_of) AS DATE) AS m,
                 CAST(date_trunc('year', as_of) AS DATE) AS y FROM report_periods))
  WHERE date_start IS NOT NULL AND date_end IS NOT NULL
),
shoppers AS (
  SELECT DISTINCT p.period_type, a.card_account AS member_card, a.brandname, a.store_code, a.territoryname, a.categoryname
  FROM card_activity a JOIN periods p ON a.ticket_date >= p.date_start AND a.ticket_date < p.date_end
  WHERE a.categoryname IS NOT NULL
)
SELECT s.period_type, s.brandname, s.territoryname, s.categoryname, st.store_format, count(*) AS total
FROM shoppers s LEFT JOIN store_master st ON st.store_code = s.store_code GROUP BY ALL
