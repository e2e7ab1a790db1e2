"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its own general interface and a thin
job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
Nothing else in the library imports this package.

Functions that run inside tasks travel to the executors by value, so the
package itself need not be installed there; numpy, pyarrow and the other
third-party modules must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
