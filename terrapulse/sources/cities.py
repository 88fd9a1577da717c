"""The city list as users receive it: quoted CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITIES_SCHEMA = (
    "city string, city_ascii string, lat double, lng double, country string, iso2 string, iso3 string, "
    "admin_name string, capital string, population bigint, id bigint"
)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Typed cities from a CSV file or folder.

    Quotes inside values are doubled; values may hold commas, backslashes, line breaks and
    outer spaces. An empty capital or number is NULL, other empty text the empty string.
    """
    cities = spark.read.schema(CITIES_SCHEMA).csv(path, header=True, quote='"', escape='"', multiLine=True, mode="FAILFAST")
    return cities.fillna("", subset=["city", "city_ascii", "country", "iso2", "iso3", "admin_name"])
