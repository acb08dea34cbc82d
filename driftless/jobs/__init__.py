"""The jobs that keep an organisation's staff, access, timecard and roster replicas in step.

Each job takes a session and the folder of the Parquet tables, and returns its result. Jobs that
sync work on a copy of the replica in the shared checkpoint folder and never change their input.
Beside each module, ``*_sql`` states the expected results independently, in DuckDB's SQL.
"""
