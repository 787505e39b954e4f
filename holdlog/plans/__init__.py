"""Predefined queries over a directory of tables, each a function taking `(spark, data_dir)`.

Queries never modify `data_dir`. Those that run a job create a new working directory under
`spark.checkpoint.dir`. Each companion `<module>_sql` module holds equivalent DuckDB SQL,
written for readability and used as a reference implementation in the tests.
"""
