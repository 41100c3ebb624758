"""Service telemetry analytics on Spark.

Aggregates request events into per-service minute metrics, detects anomalies with two threshold
rules, and generates incident summaries with a language model.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their task
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
