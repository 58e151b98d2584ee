"""Jobs: each takes (spark, tables_dir) and returns a lazy DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``.
Each job module keeps, next to a job, the SQL that states the same result
over the same tables (tables registered as views under their names), which
the tests run in DuckDB and compare with the job.
"""
