"""Every job and report as a ready-made query: a function of a session and a data folder.

The folder holds the input tables as `TABLE.parquet`, or is a store. It is never changed: a query
for a job that writes is a dry run on a scratch store, and returns what the job did. Further
arguments have defaults. Where SQL can state a result, `sql/NAME.sql` does so for DuckDB.
"""
