-- streaming_daily_store_sales: DuckDB SQL over the input tables, registered as views under their names.
SELECT store_code, trxn_date, count(*) AS lines, count(DISTINCT ticket_id) AS tickets, sum(sales_amt) AS sales_amount
FROM receipt_lines
WHERE member_account IS NOT NULL AND member_card IS NOT NULL AND dept_code IS NOT NULL AND dept_code <> '22'
  AND bp_flag IS NULL AND sales_qty > 0 AND pos_group IS NOT NULL AND pos_group <> 9
  AND trxn_date >= DATE '2025-01-01' AND trxn_date < DATE '2026-01-01'
GROUP BY store_code, trxn_date
