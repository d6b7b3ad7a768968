"""Preparation of text for training language models: archives, filters, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors whole, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
