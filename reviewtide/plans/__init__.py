"""Batch jobs and reports.

Each is a function that takes DataFrames, or a warehouse if it writes data. Each also has a
``(spark, data_dir)`` entry point that runs it on a dataset and, where the result can be expressed in SQL,
a reference ``.sql`` file that the tests compare it against.
"""
