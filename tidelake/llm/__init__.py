"""Operators that prepare text corpora for model training: extraction, filtering, near-duplicate
removal, tokenization, packing and search, each as a Spark job over whole tables."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions sent to executors carry their code, so the package need not be installed there.
register_pickle_by_value(sys.modules[__name__])
