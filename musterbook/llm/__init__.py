"""Text corpus preparation for language model training: filtering, deduplication, search and packing.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to a
directory of tables; the other modules define the operators, which take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

from musterbook.sources import folders

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(folders)
