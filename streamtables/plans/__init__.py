"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, reads the
log tables it needs from that folder, writes its outputs under the shared
work folder and returns its result as a DataFrame."""
