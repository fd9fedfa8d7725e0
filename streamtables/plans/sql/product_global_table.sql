WITH lines AS (
  SELECT file_name, line_no, substr(line, 1, instr(line, '|') - 1) AS record_key,
    regexp_replace(substr(line, instr(line, '|') + 1), '\r$', '') AS value
  FROM product_lines WHERE instr(line, '|') > 0),
products AS (
  SELECT record_key,
    arg_max_null(CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.id') AS BIGINT) END, (file_name, line_no)) AS id,
    arg_max_null(CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END, (file_name, line_no)) AS name
  FROM lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  GROUP BY record_key)
SELECT record_key, id, name FROM products
