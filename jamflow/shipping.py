"""Ship executor-side Python code by serializing it with each task."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module or package for pickling by value, so executors don't need jamflow installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
