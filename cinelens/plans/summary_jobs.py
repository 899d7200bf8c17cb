"""People, weather and purchase summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import summaries as U
from cinelens.sources import tables

FRIENDS_UP_TO_AGE_SQL = "SELECT id, name, age FROM friend_profiles WHERE age <= 18"
AVG_FRIENDS_BY_AGE_SQL = "SELECT age, avg(friends) AS avg_friends FROM friend_profiles GROUP BY age"
READINGS_OF_SQL = "SELECT * FROM station_readings WHERE measure = 'TMIN'"
MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, min(temperature) AS min_temperature FROM station_readings
WHERE measure = 'TMIN' GROUP BY station_id
"""
TOTAL_SPEND_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend
FROM customer_orders GROUP BY customer_id
"""
CUSTOMER_SPEND_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS BIGINT) AS rank,
       customer_id, total_spend
FROM ({TOTAL_SPEND_BY_CUSTOMER_SQL}) WHERE total_spend IS NOT NULL
"""
STATION_MONTHLY_CLIMATE_SQL = """
WITH used AS (
  SELECT DISTINCT station_id, ts, measure, temperature, col1, col2, col3, CAST(try_strptime(ts, '%Y%m%d') AS DATE) AS day
  FROM station_readings
  WHERE regexp_full_match(ts, '[0-9]{8}') AND try_strptime(ts, '%Y%m%d') IS NOT NULL AND col2 = '' AND temperature <> -9999
    AND measure IN ('TMAX', 'TMIN', 'PRCP')),
lows AS (SELECT station_id, month(day) AS m, avg(temperature) AS usual_low FROM used WHERE measure = 'TMIN' GROUP BY ALL),
months AS (
  SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month,
         avg(temperature) FILTER (measure = 'TMAX') AS mean_high, avg(temperature) FILTER (measure = 'TMIN') AS mean_low,
         count(DISTINCT day) FILTER (measure = 'PRCP' AND temperature > 0) AS wet_days
  FROM used GROUP BY ALL)
SELECT a.station_id, a.month, mean_high, mean_low, wet_days, usual_low
FROM months a LEFT JOIN lows b ON a.station_id = b.station_id AND month(a.month) = b.m
"""
FROST_SPELLS_SQL = """
WITH lows AS (
  SELECT station_id, CAST(try_strptime(ts, '%Y%m%d') AS DATE) AS day, min(temperature) AS low FROM station_readings
  WHERE measure = 'TMIN' AND regexp_full_match(ts, '[0-9]{8}') AND try_strptime(ts, '%Y%m%d') IS NOT NULL AND col2 = '' AND temperature <> -9999
  GROUP BY ALL HAVING min(temperature) < 0),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INT) AS run FROM lows)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days, min(low) AS lowest FROM runs GROUP BY station_id, run
"""


def friends_up_to_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 18 or younger: id, name and age."""
    return U.people_up_to_age(tables.load_table(spark, data_dir, "friend_profiles"))


def avg_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friend count per age (NULL age a group)."""
    return U.avg_friends_by_age(tables.load_table(spark, data_dir, "friend_profiles"))


def readings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows whose measure is exactly 'TMIN'."""
    return U.readings_of(tables.load_table(spark, data_dir, "station_readings"))


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN value per station, in tenths of a degree."""
    return U.min_temperature(tables.load_table(spark, data_dir, "station_readings"))


def total_spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact two-decimal spend per customer."""
    return U.total_spend(tables.load_table(spark, data_dir, "customer_orders"))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by total spend, largest first, ties by id."""
    return U.spend_ranking(tables.load_table(spark, data_dir, "customer_orders"))


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean highs and lows, wet days and the usual low of every station and month."""
    return U.monthly_climate(tables.load_table(spark, data_dir, "station_readings"))


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of frost days at each weather station, with its length and lowest temperature."""
    return U.frost_spells(tables.load_table(spark, data_dir, "station_readings"))
