"""Spatial and trajectory analytics for GPS fixes and points of interest, on PySpark."""

import sys

from pyspark import cloudpickle

from trailgrid.model import Box, Circle, Season

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Box", "Circle", "Season"]
