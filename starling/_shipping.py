"""Make a module's Python UDF code travel with the job.

Functions that run inside Python workers are pickled by reference when their
module is importable on the driver; workers that do not have this package
installed would then fail to import it.  Registering the module for
pickling by value ships its code with each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
