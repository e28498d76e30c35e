"""Operators that turn a raw document corpus into language-model training data.

Each module holds one operator on DataFrames of documents; :mod:`botscope.llm.queries`
applies them to the tables of one folder.  Functions that run in Python workers
are shipped by value, so executors need not have the package installed.
"""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ByValue:
    """Pickles as the value it holds, with the classes that the value needs."""

    def __init__(self, value: object):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.data,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of this package; executors get it whole, once per worker process."""
    return spark.sparkContext.broadcast(_ByValue(value))
