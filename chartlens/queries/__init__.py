"""Predefined analyses over a folder of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also
accept ``output_dir``, which defaults to a temporary folder that lasts until the process exits.
"""
