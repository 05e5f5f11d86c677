"""Change detection between two full snapshots of the order book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.ingest import erp
from tallymill.sources.landing import LandingZone
from tallymill.sources.tables import SOURCE, SYSTEM
from tallymill.staging.erp import DeclaredColumn, typed

TABLE = "ORDER_TRL"
LINE_KEYS = [SOURCE, SYSTEM, "order_num", "seq_num"]


def read_last_two_snapshots(
    landing: LandingZone, schema: list[DeclaredColumn]
) -> tuple[DataFrame, DataFrame]:
    """Stage each source's previous and latest order line snapshots, skipping sources whose latest is not loaded."""

    def stage_snapshots(snapshots: list[erp.Snapshot]) -> DataFrame:
        if any(snapshot.status == erp.LOADED for snapshot in snapshots):
            raw = erp.read_snapshots(landing, TABLE, snapshots)
        else:
            raw = landing.spark.range(0).selectExpr(f"string(NULL) AS {SOURCE}")
        return raw.select(SOURCE, *(typed(raw, column) for column in schema))

    latest = [
        snapshot
        for snapshot in erp.find_snapshots(landing, TABLE)
        if snapshot.status == erp.LOADED
    ]
    return stage_snapshots(
        [erp.find_previous_snapshot(landing, snap) for snap in latest]
    ), stage_snapshots(latest)


def diff_order_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ADDED, REMOVED and CHANGED order lines, with their row count and open quantity in each snapshot.

    A line has changed if the count of any of its distinct rows differs between snapshots. Keys and
    values are compared null-safely. The diff uses two aggregations, so duplicate keys are supported.
    """
    combined = derive(old, _old="1", _new="0").unionByName(
        derive(new, _old="0", _new="1")
    )
    row_counts = combined.groupBy(*new.columns).agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new")
    )
    lines = row_counts.groupBy(*LINE_KEYS).agg(
        F.expr("any(_old != _new) AS differs"),
        *parse_expressions(
            *(f"sum(_{side}) AS {side}_rows" for side in ("old", "new"))
        ),
        *parse_expressions(
            *(
                f"sum(quantity_open * nullif(_{side}, 0)) AS {side}_quantity"
                for side in ("old", "new")
            )
        ),
    )
    return lines.filter("differs").selectExpr(
        SOURCE,
        SYSTEM,
        "bigint(order_num) AS order_num",
        "bigint(seq_num) AS seq_num",
        "CASE WHEN old_rows = 0 THEN 'ADDED' WHEN new_rows = 0 THEN 'REMOVED' ELSE 'CHANGED' END AS change",
        "old_rows",
        "new_rows",
        *(
            f"cast({side}_quantity AS decimal(38,2)) AS {side}_quantity"
            for side in ("old", "new")
        ),
    )
