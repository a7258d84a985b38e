"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

The rest of the library does not depend on this subpackage. Its operators take DataFrames or
columns; ``queries`` applies each of them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
