"""Predefined queries that replay a data directory's tables through the streaming jobs.

Each feeds its table in batches, restarts the stream for every batch, and returns the final table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.dates import epoch_micros
from adloom.functions.numbers import cast_decimals_to_double
from adloom.sinks.facts import FactTable
from adloom.sinks.warehouse import Warehouse
from adloom.sources.tables import read_table, read_tenants
from adloom.streaming.alerts import BudgetAlerts
from adloom.streaming.events import HourlyDelivery, LiveAttribution
from adloom.streaming.objects import CurrentSnapshots, NewLeads
from adloom.vocabulary import CORE_MEASURES
