WITH lines AS (
  SELECT file_name, line_no, substr(line, 1, instr(line, '|') - 1) AS record_key,
    regexp_replace(substr(line, instr(line, '|') + 1), '\r$', '') AS value
  FROM product_lines WHERE instr(line, '|') > 0)
SELECT file_name, line_no, ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS seq, record_key, value FROM lines
