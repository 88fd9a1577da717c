"""Narrow readers of the site tables: each selects only the columns a job uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapulse.sources.tables import read_table


class SiteTables:
    """The site's input tables under one folder, read with pruned columns."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    def users(self, *extra: str) -> DataFrame:
        return self.read("site_users", ["id", "location", *extra])

    def posts(self) -> DataFrame:
        return self.read("site_posts", ["id", "post_type_id", "creation_date", "owner_user_id"])

    def comments(self) -> DataFrame:
        return self.read("site_comments", ["id", "creation_date", "user_id"])

    def mappings(self) -> DataFrame:
        return self.read("location_mappings", ["location", "country"])

    def dump(self) -> DataFrame:
        return self.read("dump_records", ["source", "record"])

    def pages(self) -> DataFrame:
        return self.read("geo_pages", ["page_id", "html"])

    def fixes(self) -> DataFrame:
        return self.read("name_fixes", ["scope", "name", "fixed"])

    def cities(self) -> DataFrame:
        return self.read("world_cities", ["city", "city_ascii", "country"])

    def aliases(self) -> DataFrame:
        return self.read("location_aliases", ["country", "token"])
