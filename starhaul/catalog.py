"""Registry of jobs that can be run by name: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starhaul.analytics import queries as analytics
from starhaul.ingest import queries as ingest
from starhaul.mining import queries as mining
from starhaul.models import queries as models
from starhaul.plans import queries as plans
from starhaul.quality import queries as quality
from starhaul.star import queries as star
from starhaul.streaming import queries as streaming

# Each job takes a SparkSession and a data directory path, and returns a DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (ingest, star, plans, quality, analytics, mining, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
