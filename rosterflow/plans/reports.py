"""Reports on user registrations, demographics and locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow import crosscheck as sql
from rosterflow.functions.addresses import country_of
from rosterflow.functions.dates import age_in_years, parse_instant, utc_date
from rosterflow.operators.messages import get_latest_messages
from rosterflow.sources.recorded import read_table, open_user_topic

DEFAULT_AGE_DATE = date(2024, 3, 31)


def count_monthly_registrations(users: DataFrame) -> DataFrame:
    """Count new and cumulative registrations per country for every month from its first registration to its last.

    The windows run over monthly aggregates, so each country's partition is bounded by the number of months.
    """
    day = utc_date(parse_instant(F.col("registered_date")))
    country_window = Window.partitionBy("country").orderBy("active")
    active_month = F.col("active")
    month = F.col("month")
    return (
        users.select(country_of(F.col("address")).alias("country"), day.alias("day"))
        .groupBy("country", (F.year("day") * 12 + F.month("day") - 1).alias("active"))
        .agg(F.count("day").alias("users"))
        .where(F.col("users") > 0)
        .withColumns(
            {
                "cumulative": F.sum("users").over(country_window),
                "next_active": F.lead(active_month).over(country_window),
            }
        )
        .withColumn(
            "month",
            F.explode(
                F.sequence(
                    active_month, F.coalesce(F.col("next_active") - 1, active_month)
                )
            ),
        )
        .select(
            "country",
            F.make_date(
                F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)
            ).alias("month_start"),
            F.when(month == active_month, F.col("users"))
            .otherwise(0)
            .alias("registrations"),
            "cumulative",
        )
    )


def build_demographic_cube(users: DataFrame, on: date) -> DataFrame:
    """Count users by country, gender and ten-year age band, with subtotals. ``rolled_up`` is the grouping id bitmask."""
    age = age_in_years(utc_date(parse_instant(F.col("dob"))), on)
    dimensions = users.select(
        country_of(F.col("address")).alias("country"),
        "gender",
        (F.floor(age / 10) * 10).cast("int").alias("age_band"),
    )
    # Pre-aggregate at the finest grain so the cube's 8x expansion applies to grouped counts rather than user rows.
    base_counts = dimensions.groupBy(dimensions.columns).count()
    totals = base_counts.cube(dimensions.columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"), F.sum("count").alias("users")
    )
    return totals.select("rolled_up", *dimensions.columns, "users")


def rank_top_locations(locations: DataFrame, top: int) -> DataFrame:
    """Return each country's cities up to rank ``top``, including ties, with their share of the country's profiles."""
    valid_locations = locations.dropna(subset=["country", "city"])
    city_counts = valid_locations.groupBy("country", "state", "city").agg(
        F.count("*").alias("profiles")
    )
    country_totals = city_counts.groupBy("country").agg(
        F.sum("profiles").alias("total")
    )
    # With rank as the only window function, Spark applies the limit in every task before shuffling by country.
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("profiles")))
    top_cities = city_counts.withColumn("city_rank", rank).where(
        F.col("city_rank") <= top
    )
    return (
        top_cities.join(country_totals, "country")
        .withColumn("share", F.col("profiles") / F.col("total"))
        .drop("total")
    )


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored users' registrations per country and month, zero-filling months with no registrations."""
    return count_monthly_registrations(read_table(spark, data_dir, "stored_users"))


def age_gender_country_cube(
    spark: SparkSession, data_dir: str, on: date = DEFAULT_AGE_DATE
) -> DataFrame:
    """Count current users by country, gender and age, using the topic because the stored table has no birth dates."""
    return build_demographic_cube(
        get_latest_messages(
            open_user_topic(spark, data_dir).read(), ["address", "gender", "dob"]
        ),
        on,
    )


def top_cities_by_country(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank each country's most common cities over all archived profiles."""
    # Zip only the three leaf fields so nested schema pruning can skip the rest of the profile.
    leaf_columns = (
        F.col(f"results.location.{name}").alias(name)
        for name in ("country", "state", "city")
    )
    return rank_top_locations(
        read_table(spark, data_dir, "typed_responses").select(
            F.inline(F.arrays_zip(*leaf_columns))
        ),
        top,
    )


MONTHLY_REGISTRATIONS_SQL = f"""
WITH users AS (
    SELECT id, {sql.COUNTRY_EXPR} AS country,
        date_trunc('month', {sql.parse_strict_timestamp("registered_date")})::DATE AS month_start
    FROM stored_users),
months AS (
    SELECT country, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM users GROUP BY country)
SELECT country, month_start, count(id) AS registrations,
    (sum(count(id)) OVER (PARTITION BY country ORDER BY month_start))::BIGINT AS cumulative
FROM months LEFT JOIN users USING (country, month_start) GROUP BY country, month_start
"""

DEMOGRAPHIC_CUBE_SQL = f"""
WITH {sql.MESSAGES_CTE},
users AS (
    SELECT {sql.COUNTRY_EXPR} AS country, gender, strftime({sql.parse_strict_timestamp("dob")}, '%Y%m%d')::INT AS born,
        if(born <= {DEFAULT_AGE_DATE:%Y%m%d}, ({DEFAULT_AGE_DATE:%Y%m%d} - born) // 100000 * 10, NULL) AS age_band
    FROM latest)
SELECT grouping(country, gender, age_band)::INT AS rolled_up, country, gender, age_band, count(*) AS users
FROM users GROUP BY CUBE (country, gender, age_band) HAVING count(*) > 0
"""

TOP_LOCATIONS_SQL = """
WITH places AS (
    SELECT p.location.country AS country, p.location.state AS state, p.location.city AS city, count(*) AS profiles
    FROM (SELECT unnest(results) AS p FROM typed_responses) WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY country ORDER BY profiles DESC))::INT AS city_rank,
    profiles / sum(profiles) OVER (PARTITION BY country) AS share
FROM places QUALIFY city_rank <= 5
"""
