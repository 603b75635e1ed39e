"""Shipping of task code to executors.

Functions that run inside tasks are pickled by value, so a worker runs them
without importing this package, as when it is used from a notebook or a
driver whose folder the executors do not share.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of a module by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
