"""Named job that erases users from the warehouse at ``warehouse`` or a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import MODELS
from tallyhouse.models.dataset import Dataset
from tallyhouse.privacy.erasure import erase_users, summarize_rows_by_user
from tallyhouse.settings import DEFAULT_RUN_TIME
