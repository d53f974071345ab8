"""Predict students' grade point averages from school records with Spark."""

import sys

from pyspark import cloudpickle

from gradecast.spec import FeatureSpec, Mode, Slot

__all__ = ["FeatureSpec", "Mode", "Slot"]

# Pickle the few executor-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
