"""Streaming jobs that incrementally update tables as input files arrive.

Each job takes ``(spark, data_dir)``, processes the available files and returns its output table. When rerun with
the same ``output_dir``, it resumes from its checkpoint and processes only new files, with exactly-once semantics.
"""
