"""NumPy and Arrow kernels that run inside Spark tasks on size-limited batches of text."""

import importlib
import pkgutil

from pyspark import cloudpickle

# Pickle kernels by value so that executors do not need this package installed.
for _module in pkgutil.iter_modules(__path__, f"{__name__}."):
    cloudpickle.register_pickle_by_value(importlib.import_module(_module.name))
