"""Housing data jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that also write files accept ``output_dir``, which defaults to a new directory on shared storage.
"""
