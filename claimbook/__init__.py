"""Spark pipeline for health-plan operators' quarterly claims expenses, from portal ingestion to reporting."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the few Python helpers used inside tasks are serialized
# with the task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
