"""PySpark jobs for rare-event classification on large tables."""

import sys

from pyspark import cloudpickle

from rarelens.errors import (
    ClassBalanceError,
    ConvergenceError,
    InvalidModelError,
    PassLimitError,
    UnusableInput,
)
from rarelens.layout import INTERCEPT, PAYMENTS, Layout

__version__ = "0.1.0"

__all__ = [
    "INTERCEPT",
    "PAYMENTS",
    "ClassBalanceError",
    "ConvergenceError",
    "InvalidModelError",
    "Layout",
    "PassLimitError",
    "UnusableInput",
]

# Pickle the executor-side NumPy helpers by value, so the package does not have to be installed
# on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
