"""Readers and writers for the files and tables of the lake."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions here that run on executors are serialized with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
