"""Named jobs. Each takes a SparkSession and a table `Source`, and returns a DataFrame.

Each `<topic>_sql.py` module is an independent DuckDB reference implementation of the jobs that can
be expressed in SQL; the tests compare the two.
"""
