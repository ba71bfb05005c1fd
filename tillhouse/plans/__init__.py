"""Batch jobs and reports, with one package per business domain.

A job is a function ``(spark, data_dir, **options) -> DataFrame``. Jobs that write data accept an ``output``
directory, which defaults to a new directory under the session's shared checkpoint directory.

Each package lists its jobs in ``JOBS`` and has a ``sql`` module with reference implementations
in plain DuckDB SQL. The tests compare each job's output against its reference query.
"""
