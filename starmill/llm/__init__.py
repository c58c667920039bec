"""Text preprocessing for language models: deduplication, filtering, tokenization and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string, text is
never truncated, and empty input produces empty output. Each operator documents how it handles null ids, duplicate
ids and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its numeric kernels ship with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
