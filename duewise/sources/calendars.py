"""Load business calendars from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewise.functions.dates import parse_iso_date
from duewise.operators.calendars import BusinessCalendar
from duewise.sources.tables import read_table


def load_house_calendar(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    """Load the business calendar shared by all schedules."""
    return BusinessCalendar(
        read_table(spark, data_dir, "business_dates"), "business_date"
    )


def read_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `market, trade_date` rows and parse the dates; unparseable dates become null."""
    raw_df = read_table(spark, data_dir, "trade_dates")
    return raw_df.withColumn("trade_date", parse_iso_date(F.col("trade_date")))


def market_calendars(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    """Load one business calendar per market."""
    return BusinessCalendar(
        read_market_days(spark, data_dir), "trade_date", by="market"
    )
