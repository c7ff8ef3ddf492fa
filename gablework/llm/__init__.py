"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Unless documented otherwise, operators read only an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
