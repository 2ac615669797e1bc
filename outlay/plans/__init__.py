"""Batch jobs and reports on contracts.

Each module defines its DataFrame transformations first, followed by ``@query`` functions that apply them to a data
folder. A query takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` dataset per table.
Queries that write tables also take an ``output_dir``, which defaults to scratch space scoped to the application.
"""
