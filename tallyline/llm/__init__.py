"""Operators that prepare a text corpus for training language models.

Tasks require numpy, Arrow and the tokenizer libraries to be installed on the executors. This package is pickled by
value and shipped with the tasks, so it does not need to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
