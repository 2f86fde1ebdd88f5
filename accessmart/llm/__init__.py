"""Operators that prepare text corpora for training language models.

Operators read only their documented columns, so extra columns can have any name. Texts are
processed in full, so memory use scales with the longest one, and empty input produces empty
output. Each operator documents how it handles nulls, empty strings, ties and duplicate rows.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
