"""Differential DNA motif enrichment analysis between groups of genomic regions, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
