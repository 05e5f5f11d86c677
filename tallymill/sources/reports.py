"""Write sorted report output to `<report>/report_date=<date>/sheet=<value>/`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.outline import ALL
from tallymill.sources.store import PARQUET_OPTIONS

SHEET = "sheet"

# Spark's CSV writer trims whitespace by default.
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class ReportFolder:
    """Output directory for reports in Parquet or CSV format."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._location = location
        self._format = file_format
        self._options = _FORMAT_OPTIONS[file_format]

    def locate(self, report: str, as_of: date) -> str:
        return f"{self._location}/{report}/report_date={as_of}"

    def write(
        self,
        report: str,
        as_of: date,
        df: DataFrame,
        sort_cols: Sequence[Column],
        partition_col: str | None = None,
    ) -> DataFrame:
        """Overwrite the report for `as_of` and return the written data, including `SHEET`.

        Each value of `partition_col` gets its own sheet; rows where it is null, such as a grand total,
        go to sheet ALL. The sort uses range partitioning, so a large sheet spans several files, ordered
        by file name. Columns starting with an underscore are used only for sorting and are not written.
        """
        sheet = (
            F.lit(ALL)
            if partition_col is None
            else F.coalesce(partition_col, F.lit(ALL))
        )
        sorted_df = (
            df.withColumn(SHEET, sheet)
            .orderBy(SHEET, *sort_cols)
            .drop(*(name for name in df.columns if name.startswith("_")))
        )
        location = self.locate(report, as_of)
        writer = (
            sorted_df.write.format(self._format)
            .options(**self._options)
            .partitionBy(SHEET)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
            location
        )
        reader = self._spark.read.format(self._format).options(**self._options)
        # Spark reads an empty-string partition value back as null.
        return reader.schema(sorted_df.schema).load(location).fillna("", SHEET)
