"""Batch jobs. Each job is a function that takes a Spark session and an input folder and returns its result.

Jobs that persist tables also take ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in plain DuckDB SQL, as
reference implementations for the tests.
"""
