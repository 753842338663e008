-- ingest_receipt_lines_validated: DuckDB SQL over the input tables, registered as views under their names.
SELECT reason, count(*) AS lines, count(DISTINCT ticket_id) AS tickets FROM (
  SELECT ticket_id, CASE
    WHEN member_card IS NULL OR member_account IS NULL THEN 'missing_card'
    WHEN dept_code IS NULL OR dept_code = '22' THEN 'excluded_dept'
    WHEN bp_flag IS NOT NULL THEN 'bonus_points'
    WHEN sales_qty IS NULL OR sales_qty <= 0 THEN 'bad_quantity'
    WHEN pos_group IS NULL OR pos_group = 9 THEN 'back_office'
    WHEN trxn_date IS NULL OR NOT (trxn_date >= DATE '2025-01-01' AND trxn_date < DATE '2026-01-01') THEN 'outside_window'
    ELSE 'ok' END AS reason
  FROM receipt_lines)
GROUP BY reason
