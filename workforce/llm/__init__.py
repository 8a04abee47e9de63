"""Preparation of text corpora for training language models.

Functions that run in Python tasks are sent to the executors whole, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
