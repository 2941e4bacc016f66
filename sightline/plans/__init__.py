"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``. Each module has a ``*_sql.py`` counterpart with a brute-force
reference implementation in plain DuckDB SQL; the tests compare the two.
"""
