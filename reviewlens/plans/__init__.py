"""Whole jobs over a folder of tables, one function ``job(spark, tables_dir)`` each,
grouped by workload; the modules also hold DuckDB SQL stating the expected result of
the jobs whose output SQL can express."""
