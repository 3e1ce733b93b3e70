"""Batch jobs, organised by subject area.

Each job has two parts: a DataFrame transformation that implements the logic, and an entry point
``run_<name>(spark, data_dir, ...)`` that reads the input tables and calls it. Jobs that write tables take an
``out_dir``, which defaults to a new directory in working storage. Where a job can be expressed in plain SQL,
the package's ``sql/<name>.sql`` provides a reference query, and the tests compare the two results.
"""
