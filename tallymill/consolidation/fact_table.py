"""The cube fact table, loaded incrementally from monthly exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.columns import parse_expressions
from tallymill.operators.joins import left_join_null_safe
from tallymill.sources.files import Folder
from tallymill.sources.scratch import checkpoint
from tallymill.sources.store import overwrite_partitions
from tallymill.sources.tables import SCHEMAS

PERIOD = "time_period"
# Partition on a prefixed copy of the period, because an empty partition value is read back as null.
_PARTITION_COLUMN = "period_folder"


class CubeFactTable:
    """Cube facts stored as a Parquet table partitioned by period."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._schema = StructType.fromDDL(SCHEMAS["cube_facts"])

    def read(self) -> DataFrame:
        """Return the stored facts, or an empty DataFrame if no period has been written yet."""
        Folder(self._spark, self._location).make_folder("")
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._location)
            .drop(_PARTITION_COLUMN)
        )

    def replace_periods(self, facts: DataFrame) -> None:
        """Overwrite or add the partitions for the periods in `facts`, leaving other partitions untouched.

        Nothing is committed until all facts are computed, so a malformed export leaves the table unchanged.
        Rebalancing keeps the file count per period low while still splitting large periods.
        """
        rows = facts.selectExpr(
            *self._schema.names, f"concat('p', {PERIOD}) AS {_PARTITION_COLUMN}"
        )
        overwrite_partitions(
            rows.hint("rebalance", _PARTITION_COLUMN), self._location, _PARTITION_COLUMN
        )

    def merge(self, staged_facts: DataFrame) -> DataFrame:
        """Merge staged facts by period, and return the updated table's totals with each period's merge action."""
        incoming = checkpoint(staged_facts.selectExpr(*self._schema.names))
        tagged_periods = (
            self.read()
            .selectExpr(PERIOD, "true AS stored")
            .union(incoming.selectExpr(PERIOD, "false AS stored"))
        )
        action_sql = """
            CASE WHEN bool_and(stored) THEN 'KEPT' WHEN bool_or(stored) THEN 'REPLACED' ELSE 'ADDED' END
        """
        actions = checkpoint(
            tagged_periods.groupBy(PERIOD).agg(
                *parse_expressions(f"{action_sql} AS action")
            )
        )
        self.replace_periods(incoming)

        keys = [PERIOD, "entity_id", "currency"]
        totals = (
            self.read()
            .groupBy(*keys)
            .agg(
                *parse_expressions(
                    "count(*) AS row_count", "ifnull(sum(amount), 0) AS amount"
                )
            )
        )
        return left_join_null_safe(totals, actions, [PERIOD]).selectExpr(
            *keys, "action", "row_count", "amount"
        )
