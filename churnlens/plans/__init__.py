"""Jobs that wire the operators to the input tables.

Every job takes a SparkSession and the folder holding the tables, and
returns a DataFrame. Where a job's result can be stated in SQL, the module
also carries that SQL (DuckDB dialect, tables as views under their own names)
as a reference the tests compare the job with.
"""
