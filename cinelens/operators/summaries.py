"""Summaries of the people, weather and purchase tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.operators.ranking import global_rank

MONEY = "decimal(18,2)"


def people_up_to_age(people: DataFrame, max_age: int = 18) -> DataFrame:
    """``id, name, age`` of people aged ``max_age`` or younger; NULL age excluded."""
    return people.where(F.col("age") <= F.lit(max_age)).select("id", "name", "age")


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Unrounded mean of non-NULL friend counts per age, ascending (NULL age a group)."""
    return (people.groupBy("age").agg(F.avg("friends").alias("avg_friends"))
            .orderBy(F.col("age").asc_nulls_first()))


def readings_of(weather: DataFrame, measure: str = "TMIN") -> DataFrame:
    """Rows whose measure equals ``measure`` exactly (case-sensitive, untrimmed)."""
    return weather.where(F.col("measure") == F.lit(measure))


def min_temperature(weather: DataFrame, measure: str = "TMIN") -> DataFrame:
    """Least non-NULL value per station among ``measure`` rows, in the input's unit and type."""
    return (readings_of(weather, measure).groupBy("station_id")
            .agg(F.min("temperature").alias("min_temperature")))


def total_spend(purchases: DataFrame) -> DataFrame:
    """Exact two-decimal sum of amounts per customer (NULL when all amounts are NULL).

    Amounts are cast to ``DECIMAL(18,2)`` before summing, so the total does not
    depend on the order in which partial sums are combined.
    """
    return (purchases.groupBy("customer_id")
            .agg(F.sum(F.col("amount").cast(MONEY)).cast(MONEY).alias("total_spend")))


def spend_ranking(purchases: DataFrame) -> DataFrame:
    """``rank, customer_id, total_spend``: customers with a total, largest first.

    The ranking is a global order, computed with a range-partitioned sort
    (``orderBy``) and positions counted per partition, so no single task holds
    all customers.
    """
    totals = total_spend(purchases).where(F.col("total_spend").isNotNull())
    ordered = totals.orderBy(F.desc("total_spend"), F.asc("customer_id"))
    return global_rank(ordered, "rank").select("rank", "customer_id", "total_spend")


READING = ["station_id", "ts", "measure", "temperature", "col1", "col2", "col3"]
# The value that stands for a missing measurement.
MISSING = -9999


def usable_readings(weather: DataFrame) -> DataFrame:
    """Readings with a ``day``: a valid date, no failed quality check (``col2``), and a value."""
    day = F.when(F.col("ts").rlike("^[0-9]{8}$"), F.try_to_date("ts", "yyyyMMdd"))
    passed = F.coalesce("col2", F.lit("")) == ""
    return (weather.select(*READING, day.alias("day"))
            .where(F.col("day").isNotNull() & passed & F.col("temperature").isNotNull() & (F.col("temperature") != MISSING)))


def monthly_climate(weather: DataFrame) -> DataFrame:
    """``station_id, month, mean_high, mean_low, wet_days, usual_low`` per station and calendar month with readings.

    ``mean_high`` and ``mean_low`` are the means of the month's TMAX and TMIN values, ``wet_days`` the days with
    precipitation, and ``usual_low`` the mean of the station's TMIN values in that month of the year over all years.
    Means are NULL without values, and repeated readings count once.  The yearly means come from the monthly sums, so the readings are grouped once.
    """
    value = lambda measure: F.when(F.col("measure") == measure, F.col("temperature"))
    monthly = (usable_readings(weather).where(F.col("measure").isin("TMAX", "TMIN", "PRCP")).distinct()
               .groupBy("station_id", F.trunc("day", "month").alias("month"))
               .agg(F.avg(value("TMAX")).alias("mean_high"), F.sum(value("TMIN")).alias("_lows"), F.count(value("TMIN")).alias("_n"),
                    F.count_distinct(F.when(value("PRCP") > 0, F.col("day"))).alias("wet_days")))
    years = Window.partitionBy("station_id", F.month("month"))
    return monthly.select("station_id", "month", "mean_high", F.try_divide("_lows", "_n").alias("mean_low"), "wet_days",
                          F.try_divide(F.sum("_lows").over(years), F.sum("_n").over(years)).alias("usual_low"))


def frost_spells(weather: DataFrame) -> DataFrame:
    """``station_id, first_day, last_day, days, lowest``: every unbroken run of days with a TMIN below 0.

    A day without a usable reading ends a run.  Readings are first reduced to one low a day, so a station's window
    holds its days only.  Consecutive days differ from their number in order by the same date.
    """
    lows = readings_of(usable_readings(weather)).groupBy("station_id", "day").agg(F.min("temperature").alias("low")).where(F.col("low") < 0)
    nth = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (lows.withColumn("_run", F.date_sub("day", nth)).groupBy("station_id", "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"), F.min("low").alias("lowest"))
            .drop("_run"))
