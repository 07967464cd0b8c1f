"""Preparing text, chats and vectors for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder. Nothing else in the package depends on this folder.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
