"""Operators that prepare text for training language models.

The rest of the library does not import this package. Its UDF code is pickled by value with each
job, so executors need numpy and pyarrow but do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
