"""Spark pipelines for five-minute electricity grid data: demand, supply, emissions and curtailment."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that the few Python functions that run on executors are serialized with
# their tasks, and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
