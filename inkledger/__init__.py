"""Spark jobs that report on a content platform's revenue sharing with its publishers.

``functions`` contains column expressions, ``operators`` domain-agnostic DataFrame transformations, ``kernels``
the NumPy routines that some operators run on executors, and ``sources`` the readers and writers. ``plans``
composes them into batch jobs and ``streaming`` into streaming jobs. Every job has an entry point
``run_<name>(spark, data_dir, ...)``.
"""

__version__ = "0.1.0"
