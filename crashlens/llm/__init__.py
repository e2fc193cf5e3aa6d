"""Preparing text, web pages and vectors as training data for language models.

Each module holds one operation on a Spark DataFrame and, below it, the query that applies
the operation to the tables of a folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions travel to executors with their code, which then need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
