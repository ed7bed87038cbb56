"""Batch jobs.

Each job consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it
on a directory of tables with the city's default parameters. Where the result can be expressed in
plain SQL, a ``*_SQL`` constant next to the job holds a brute-force reference query in the DuckDB
dialect; the tests compare the two.
"""
