"""Operators that prepare text, pages, conversations and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Send this package's code along with each task instead of requiring it on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
