WITH RECURSIVE rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM patient_events WHERE patient_key IS NOT NULL AND status IS NOT NULL),
seq AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_key ORDER BY log_time, log_partition, log_offset) AS i FROM rec),
run(patient_key, i, log_partition, log_offset, stored) AS (
  SELECT patient_key, i, log_partition, log_offset, status FROM seq WHERE i = 1
  UNION ALL
  SELECT s.patient_key, s.i, s.log_partition, s.log_offset,
    CASE WHEN r.stored IS NULL THEN s.status WHEN s.status = 'check-out' THEN NULL ELSE 'test' END
  FROM run r JOIN seq s ON s.patient_key = r.patient_key AND s.i = r.i + 1)
SELECT log_partition, log_offset, patient_key, stored AS status FROM run
