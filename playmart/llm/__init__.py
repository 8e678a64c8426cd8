"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies them
to a folder of tables.  Python code that runs inside tasks travels with them,
so executors need the third-party packages but not this one.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
