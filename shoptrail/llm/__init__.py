"""Operators that turn raw documents, pages, chats and embeddings into training data.

The package is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
