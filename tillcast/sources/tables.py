"""Reader for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.columns import project
from tillcast.operators.concurrency import map_in_parallel
from tillcast.operators.joins import join_dimension
from tillcast.sources.csv_files import read_with_schema
from tillcast.sources.files import Folder
from tillcast.sources.schemas import (
    TABLE_COLUMNS,
    STRING_DATE_COLUMNS,
    validate_schema,
    get_table_ddl,
)


class TableReader:
    """Reads ``<table>.parquet``, or else ``<table>.csv``, with its declared schema, e.g. ``tables["reviews"]``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, shops_df: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self._shops = shops_df
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            df = self._open(table)
            filter_by_shop = self._shops is not None and "shop_id" in df.columns
            self._opened[table] = (
                join_dimension(df, self._shops, ["shop_id"], "inner")
                if filter_by_shop
                else df
            )
        return self._opened[table]

    def of_shops(self, shops_df: DataFrame) -> TableReader:
        """Return a reader filtered to the shops in ``shops_df``, which must be unique by ``shop_id``."""
        return TableReader(self.spark, self.folder.path, shops_df)

    def all(self) -> dict[str, DataFrame]:
        return {table: self[table] for table in TABLE_COLUMNS}

    def _is_csv(self, table: str) -> bool:
        return not self.folder.has(f"{table}.parquet") and self.folder.has(
            f"{table}.csv"
        )

    def _open(self, table: str) -> DataFrame:
        if self._is_csv(table):
            return read_with_schema(
                self.spark, self.folder / f"{table}.csv", TABLE_COLUMNS[table]
            )
        path = self.folder / f"{table}.parquet"
        if table in STRING_DATE_COLUMNS:
            # Imports store these columns as parsed dates, so cast them back to the declared types.
            cast_exprs = {
                name: f"CAST({name} AS {data_type})"
                for name, data_type in TABLE_COLUMNS[table].items()
            }
            return project(self.spark.read.parquet(path), **cast_exprs)
        return self.spark.read.schema(get_table_ddl(table)).parquet(path)

    def check(self, tables: Iterable[str], needs_load_time: bool = False) -> None:
        """Validate the schemas of Parquet tables, since missing columns would otherwise be read as nulls.

        CSV tables are skipped because their headers are validated on every read.
        """

        def validate_table(table: str) -> None:
            if not self._is_csv(table):
                validate_schema(
                    self.spark.read.parquet(self.folder / f"{table}.parquet"),
                    table,
                    needs_load_time,
                )

        map_in_parallel(self.spark, validate_table, tables)
