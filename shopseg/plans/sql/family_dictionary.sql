-- family_dictionary: DuckDB SQL over the input tables, registered as views under their names.
WITH fam AS (
  SELECT dept_code || class_code AS family_code, family_name, family_chn_name FROM family_master
)
SELECT * FROM fam
