-- segment_sales_by_month: DuckDB SQL over the input tables, registered as views under their names.
WITH own AS (
  SELECT member_card, store_code, arg_min(label, list_position(['smart', 'finest', 'bargain', 'quick', 'pleasure'], label)) AS label
  FROM {{customer_labels_no_noise}} WHERE label IS NOT NULL GROUP BY ALL
),
once AS (
  SELECT DISTINCT ON (ticket_id, sub_id) * FROM receipt_lines
  WHERE member_account IS NOT NULL AND member_card IS NOT NULL AND dept_code <> '22' AND bp_flag IS NULL
    AND sales_qty > 0 AND pos_group <> 9 AND trxn_date >= DATE '2025-01-01' AND trxn_date < DATE '2026-01-01'
),
months AS (
  SELECT CAST(date_trunc('month', l.trxn_date) AS DATE) AS month, coalesce(o.label, 'others') AS label,
         count(DISTINCT l.member_card) AS members, count(DISTINCT l.ticket_id) AS tickets,
         sum(coalesce(l.sales_amt, 0)) AS sales_amount,
         sum(coalesce(l.coupon_disc, 0) + coalesce(l.promo_disc, 0) + coalesce(l.mpsp_disc, 0)) AS discount_amount
  FROM once l LEFT JOIN own o ON o.member_card = l.member_card AND o.store_code = l.store_code
  GROUP BY ALL
)
SELECT *, sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY month), 0) AS sales_share FROM months
