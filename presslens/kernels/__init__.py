"""The few array routines that run inside tasks, on Arrow batches.

They import nothing from the rest of the package and are sent along with the tasks that use them,
so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
