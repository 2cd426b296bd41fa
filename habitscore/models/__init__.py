"""Classifiers: Spark ML tree ensembles and a recurrent network with data-parallel training."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
