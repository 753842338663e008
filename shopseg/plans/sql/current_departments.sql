-- current_departments: DuckDB SQL over the input tables, registered as views under their names.
WITH dept AS (
  SELECT dept_id, dept_cd, dept_nm_lcl, dept_nm_en, div_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dept_cd ORDER BY date_key DESC, dept_id DESC) AS rn FROM dept_history
  ) WHERE rn = 1
)
SELECT * FROM dept
