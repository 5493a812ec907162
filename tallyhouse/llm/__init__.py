"""Text preprocessing for LLM training: filtering, deduplication, scrubbing and packing.

Throughout this package, null texts are treated as empty and each text is processed in full. Task
memory scales with the longest text, not with partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
