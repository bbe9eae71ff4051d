"""Readers for the source formats: JSON-RPC responses, XLSX workbooks and CSV files."""

import sys

from pyspark import cloudpickle

# Pickle the decoders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
