"""Registry of named queries that run on a directory of the shop's Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.models import queries as models
from tallymill.plans.customers import queries as customers
from tallymill.plans.logs import queries as logs
from tallymill.plans.orders import queries as orders
from tallymill.plans.repair import queries as repair
from tallymill.plans.sales import queries as sales
from tallymill.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sales, customers, orders, repair, logs, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
