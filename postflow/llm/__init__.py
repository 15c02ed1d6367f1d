"""Prepare a text corpus for training language models: extract, scan, filter, deduplicate, pack and shard.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Null text is treated as
empty. Reports ignore all other columns and filters pass them through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
