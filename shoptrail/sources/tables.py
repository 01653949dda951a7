"""The shop's raw tables and their declared schemas.

A source is either a directory that stores each table as ``<name>.parquet`` (a file or a directory
of files), or ``catalog:<database>`` for tables registered in Spark's catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class RawTable:
    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns. Schema inference is skipped, so no file is opened yet."""
        if data_dir.startswith(CATALOG_PREFIX):
            return self.read_checked(spark, data_dir)
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns, raising :class:`SchemaMismatchError` if validation fails."""
        if data_dir.startswith(CATALOG_PREFIX):
            df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{self.name}")
        else:
            df = spark.read.parquet(self._path(data_dir))
        # All timestamps are UTC, so treat timestamp_ntz and timestamp as the same type.
        actual_types = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return df.select(*expected_types)

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


ACTIONS = RawTable(
    "user_visit_action",
    "action_date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, "
    "pay_category_ids string, pay_product_ids string, city_id bigint",
)
USERS = RawTable(
    "user_info",
    "user_id bigint, username string, name string, age int, "
    "professional string, city string, sex string",
)
PRODUCTS = RawTable(
    "product_info", "product_id bigint, product_name string, extend_info string"
)
CITIES = RawTable("city_area", "city_id bigint, city_name string, area string")
TASKS = RawTable("analysis_task", "task_id bigint, task_params string")
AD_MESSAGES = RawTable(
    "ad_click_log", "message_id bigint, arrived_at timestamp, line string"
)
AD_BLACKLIST = RawTable("ad_blacklist", "user_id bigint")
AD_USER_COUNTS = RawTable(
    "ad_user_click_count",
    "click_date string, user_id bigint, ad_id bigint, click_count bigint",
)
AD_GEO_COUNTS = RawTable(
    "ad_stat",
    "click_date string, province string, city string, ad_id bigint, click_count bigint",
)
