"""Text corpus preparation for language-model training: filter, deduplicate, shard and pack.

Operators read the ``doc_id`` and ``text`` columns and ignore others unless configured to use them.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
