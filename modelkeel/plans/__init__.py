"""Predefined queries. Each takes ``(spark, data_dir)``, reads the platform's tables and returns a DataFrame.

Queries that run a job create an empty workspace for it in the session's shared directory. Each module
has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

# Run key for a job that runs in its own workspace.
FIRST_RUN = "first"
