"""Prepare text corpora for language model training.

Nothing else in the library imports this package. Its functions are pickled by value and shipped
to executors with each task, so the package only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
