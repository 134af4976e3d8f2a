"""Batch jobs: each reads a source directory, applies operators and returns its result.

Every job is called as ``job(spark, source_dir)``. Jobs that write tables also take an
``output_dir``; without one they write to scratch space that lasts for the application's lifetime.
"""
