"""Named jobs that run end-to-end builds into the warehouse at ``warehouse`` or a scratch warehouse."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import MODELS
from tallyhouse.models.dataset import Dataset
from tallyhouse.plans.publish import attach, publish
from tallyhouse.settings import DEFAULT_RUN_TIME
from tallyhouse.storage.warehouse import MARTS
