"""Runnable queries and jobs.

Every function here takes a session and a folder of raw tables (``<dir>/<name>.parquet``)
and returns a lazy DataFrame; the jobs also write their outputs. The ``sql``
folder holds, for many queries, an equivalent standard-SQL statement over the
raw tables, used to cross-check results in another engine.
"""
