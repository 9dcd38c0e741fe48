"""Clean, deduplicate and pack a text corpus for language-model training.

The rest of the library does not depend on this package. Its executor-side functions are pickled
by value and shipped with each task, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
