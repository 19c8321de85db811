"""Operators that prepare large text corpora for language-model training.

The functions of this subpackage that run on executors are sent along with
each job, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
