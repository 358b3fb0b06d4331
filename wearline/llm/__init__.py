"""Operators for preparing a text corpus for language-model training.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with the job, so
executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
