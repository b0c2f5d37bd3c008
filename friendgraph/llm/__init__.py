"""Preparing text, pages, chats and embeddings as training data for language models.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface, and the query that runs it over a data folder.  Nothing else in
the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
