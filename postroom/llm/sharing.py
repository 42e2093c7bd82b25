"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledPayload:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledPayload(value))
