"""Prepare text corpora for language model training: filtering, deduplication, scoring, search and tokenization.

Nothing else in the library depends on this package. Its operators follow these conventions:

* They read only the columns they name, so extra columns cannot cause name collisions.
* Null text is treated as empty, and an empty input produces an empty result.
* Unless stated otherwise, each input row produces one output row, even if its id is null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
