"""Jobs: each reads the input tables from a folder and returns the result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
dashboard's defaults, so it can be scheduled or called from a notebook alike.
"""
