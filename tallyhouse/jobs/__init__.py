"""Job definitions, one module per domain.

Functions named `run_*` are entry points that take input and output paths. Functions with the
signature `(spark, data_dir)` are queries over a directory of input tables and write only to
scratch space. Each `*_sql` module provides the equivalent DuckDB reference queries for the tests.
"""
