"""Telemetry analytics on Spark: curation, quality rules, metering and billing."""

import sys

from pyspark import cloudpickle

from meterloom.session import build_session
from meterloom.settings import Settings

__all__ = ["Settings", "build_session"]

# Serialize the NumPy kernels with their tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
