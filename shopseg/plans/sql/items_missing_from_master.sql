-- items_missing_from_master: DuckDB SQL over the input tables, registered as views under their names.
SELECT item_id, count(*) AS lines, count(DISTINCT ticket_id) AS tickets, count(DISTINCT store_code) AS stores,
  sum(sales_amt) AS sales_amount
FROM receipt_lines WHERE item_id NOT IN (SELECT item_id FROM item_master WHERE item_id IS NOT NULL)
GROUP BY item_id
