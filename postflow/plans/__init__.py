"""Predefined plans that run each job and report against a dataset directory.

A plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write to a store or the log do so in a
fresh sandbox and return the result, so they act as dry runs that leave the dataset unchanged.
"""
