"""Validation and loading of the event feeds, with rejected rows quarantined for inspection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.literals import literal
from tillcast.operators.columns import aggregate, extend, project, stack
from tillcast.operators.concurrency import map_in_parallel
from tillcast.operators.ranking import flag_duplicates
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader

ACCEPTED, QUARANTINE = "accepted", "quarantine"


@dataclass(frozen=True)
class FeedValidationRules:
    """A feed's required event date column and the SQL predicate that identifies invalid rows."""

    event_date: str
    impossible: str = "false"


FEED_RULES = {
    "shop_orders": FeedValidationRules("order_date", "payment_value < 0"),
    "shipments": FeedValidationRules("ship_date", "delivery_date < ship_date"),
    "product_returns": FeedValidationRules("return_date"),
    "reviews": FeedValidationRules("review_date", "rating NOT BETWEEN 1 AND 5"),
    "web_traffic": FeedValidationRules(
        "traffic_date", "bounce_rate NOT BETWEEN 0 AND 1"
    ),
}


def add_validation_outcome(feed_df: DataFrame, rules: FeedValidationRules) -> DataFrame:
    """Add an ``outcome`` column with the first match of ``repeat``, ``no_date``, ``bad_value`` or ``accepted``."""
    outcome_expr = f"""CASE
        WHEN is_repeat THEN 'repeat'
        WHEN {rules.event_date} IS NULL THEN 'no_date'
        WHEN {rules.impossible} THEN 'bad_value'
        ELSE '{ACCEPTED}' END"""
    return project(
        flag_duplicates(feed_df, "loaded_at"), feed_df.columns, outcome=outcome_expr
    )


class LoadedFeeds:
    """The stored feeds, each written in one pass to ``area=accepted`` and ``area=quarantine`` partitions."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._stored = {
            feed: StoredTable(spark, f"{output_dir}/{feed}") for feed in FEED_RULES
        }

    def load(self, tables: TableReader) -> None:
        """Validate the feed schemas, then write each row to its ``area`` partition, replacing any previous load."""
        tables.check(FEED_RULES, needs_load_time=True)

        def load_feed(feed: str) -> None:
            validated_df = add_validation_outcome(tables[feed], FEED_RULES[feed])
            routed_df = extend(
                validated_df,
                area=f"IF(outcome = '{ACCEPTED}', '{ACCEPTED}', '{QUARANTINE}')",
            )
            self._stored[feed].replace(routed_df, partition_by=["area"])

        map_in_parallel(self.spark, load_feed, FEED_RULES)

    def accepted(self, feed: str) -> DataFrame:
        return (
            self._stored[feed]
            .read()
            .filter(f"area = '{ACCEPTED}'")
            .drop("area", "outcome")
        )

    def quarantined(self, feed: str) -> DataFrame:
        return self._stored[feed].read().filter(f"area = '{QUARANTINE}'").drop("area")

    def report(self) -> DataFrame:
        """Count the stored rows per feed, shop and outcome."""
        outcomes_df = stack(
            project(table.read(), ["shop_id", "outcome"], table_name=literal(feed))
            for feed, table in self._stored.items()
        )
        return aggregate(
            outcomes_df, ["table_name", "shop_id", "outcome"], row_count="count(*)"
        )
