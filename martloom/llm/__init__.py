"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle the batch-processing code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
