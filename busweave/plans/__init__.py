"""End-to-end jobs: each function takes ``(spark, tables_dir)``, reads the input
tables it needs from that folder and returns the job's result DataFrame."""
