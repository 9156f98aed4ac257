"""Air-quality data pipeline on Spark: API ingestion, raw and clean zones, a star schema and reports."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
