"""Text preprocessing for LLM training: filtering, deduplication, formatting and packing.

Nothing else in the library depends on this package.

Each operator reads the columns listed in its docstring and returns a new DataFrame of IDs and
results. Other input columns are ignored, so they cannot cause name collisions. Null text is treated
as empty, invalid UTF-8 bytes are replaced with U+FFFD, and empty input produces empty output. Texts
are always processed in full, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
