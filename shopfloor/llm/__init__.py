"""Operators that turn a corpus of documents into training data: quality, deduplication, privacy, secrets,
language, token counts, sharding, mixing and packing. Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
