"""Ship Python-side code to executors by value.

Functions and processors that run in Python workers are pickled by value,
so executors do not need this package installed.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
