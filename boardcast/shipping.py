"""Getting the few helpers that run inside Python workers to the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks that call them.

    Executors then need NumPy, pandas and Arrow, but no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
