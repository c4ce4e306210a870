"""A bronze / silver / gold data lake run entirely as Spark jobs: ingest, promote, crawl and query."""

import sys

from pyspark import cloudpickle

from tarnhouse.lake import Lake
from tarnhouse.storage.s3 import S3Credentials

__all__ = ["Lake", "S3Credentials"]

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
