"""Operators that prepare text, pages and vectors as training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the job, so that a
# cluster needs its Python libraries but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
