"""Built-in audience queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adloom.audiences import identities, overlap, reach, sketches
from adloom.functions.numbers import cast_decimals_to_double
from adloom.operators.snapshots import get_current_objects
from adloom.runtime import new_scratch_path
from adloom.sinks.files import write_table
from adloom.sources.tables import read_table


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and unique clickers by campaign and impression frequency."""
    return reach.frequency_distribution(read_table(spark, data_dir, "ad_events"))


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each campaign's click-through rate declines with repeated exposure."""
    return cast_decimals_to_double(
        reach.ad_fatigue(read_table(spark, data_dir, "ad_events"))
    )


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's cumulative reach with summed daily reach, which overcounts."""
    return reach.cumulative_reach(read_table(spark, data_dir, "ad_events"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per campaign in the ordered funnel: impression, click, signup, purchase."""
    return reach.conversion_funnel(read_table(spark, data_dir, "ad_events"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign pairs with overlapping audiences within each account."""
    return overlap.audience_overlap(read_table(spark, data_dir, "ad_events"))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time reach and unique clickers per ad, ad set, campaign and account."""
    return sketches.estimate_reach(read_table(spark, data_dir, "ad_events"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per campaign and day, then estimate 1-, 7- and 28-day reach from them."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "ad_events")
    )
    return sketches.rolling_reach(
        write_table(daily_sketches, new_scratch_path(spark, "audience_sketches"))
    )


def lead_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the identity of each current lead by matching emails and phone numbers."""
    leads = get_current_objects(
        read_table(spark, data_dir, "leads"), "id", "field_data"
    )
    return identities.resolve_lead_identities(leads)
