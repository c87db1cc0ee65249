"""Registration of modules whose functions run inside Python workers.

Functions passed to applyInPandas / mapInPandas are shipped by value, so
executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
