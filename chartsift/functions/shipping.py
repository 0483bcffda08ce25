"""Serialise this package's Python helpers so executors can run them without installing it."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Serialise the module's functions and classes by value instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
