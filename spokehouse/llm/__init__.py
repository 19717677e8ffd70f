"""Text preprocessing for LLM training: cleaning, deduplication, tokenization and sharding.

Each operator takes a DataFrame and input column names. Unless documented otherwise, it returns
every input row with the output columns added, overwriting any existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
