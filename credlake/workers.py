"""Python code that runs inside executors travels with each task.

Modules whose functions execute in Python workers (HTML tokenising, entity
decoding, URL resolution) are serialised by value, so executors need only
pyspark, pandas and pyarrow on their path, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def travel_by_value(module_name: str) -> None:
    """Serialise the named module's functions and classes by value in tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
