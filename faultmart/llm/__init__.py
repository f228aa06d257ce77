"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column. Null text is
always treated as empty, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
