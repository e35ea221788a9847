"""End-to-end jobs. Each takes a session and a `Source`, and returns its result as a DataFrame.

Jobs that write tables take an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Streaming jobs resume when restarted with the same `out_dir`, and with
`follow` they run until stopped.

Each module has a companion `<module>_sql` with equivalent DuckDB queries used by the tests.
"""
