"""The purchase analyses: functions from DataFrames to a DataFrame.

Each module keeps, beside a query's code, the DuckDB SQL that states what
the query returns over tables named ``transactions``, ``customers`` and
``products``; the tests compare the two.
"""
