"""Landing zone for CSV exports from the ERP, the cube and the HR system."""

import csv
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.sources.files import HIDDEN_PREFIXES, Folder, as_pattern
from tallymill.sources.records import MAX_RECORD_BYTES, TextFile, read_records
from tallymill.sources.scratch import new_scratch_dir

FILE_PATH = "_file_path"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Files up to this size are read by a single task, like one input split of a larger file.
WHOLE_FILE_BYTES = 128 << 20


class LoadRejectedError(Exception):
    """Raised when landing files fail validation. The target table is left unchanged."""


@dataclass(frozen=True)
class ExportFile:
    """A CSV file in the landing zone, with its column names in file order."""

    path: str
    columns: tuple[str, ...]


class LandingZone(ABC):
    """A directory tree of exports, addressed by relative paths."""

    spark: SparkSession

    @abstractmethod
    def children(self, folder: str) -> dict[str, bool]:
        """Map the name of each entry directly under `folder` to whether it is a directory."""

    @abstractmethod
    def header_line(self, path: str) -> str:
        """Return the first line of an export."""

    @abstractmethod
    def read(self, exports: Sequence[ExportFile], separator: str) -> DataFrame:
        """Read the exports as string columns, union them by name and add `FILE_PATH`.

        Missing columns, empty fields and the missing trailing fields of a short record are null.
        Extra fields beyond an export's columns are ignored.
        """

    def header(self, path: str, separator: str) -> tuple[str, ...]:
        """Return the raw column names from an export's header."""
        line = self.header_line(path).removeprefix(BYTE_ORDER_MARK)
        return tuple(next(csv.reader([line], delimiter=separator, escapechar="\\")))


def build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def parse_fields(record_col: str, num_fields: int, separator: str) -> Column:
    """Parse the first `num_fields` fields of a CSV record into columns `_0`, `_1` and so on.

    Using a generator ensures each record is parsed once, however many filters reference its fields.
    """
    schema = build_string_schema(
        [f"_{i}" for i in range(max(num_fields, 1))]
    ).simpleString()
    return F.inline(F.array(F.from_csv(record_col, schema, {"sep": separator})))


def append_separator(record: Column, separator: str) -> Column:
    """Append a separator to a record from `read_records`, unless it has an unclosed quote.

    Without it, the parser would misread quotes in the last field.
    """
    return F.concat(record, F.when(F.col("is_unclosed"), "").otherwise(separator))


class LandingFolder(LandingZone):
    """A landing zone backed by a file system.

    An export is either a file or a directory of part files that each repeat the header. Quoted fields
    may contain line breaks, so Spark's CSV reader reads each file in a single task. Files larger than
    `whole_file_bytes` are instead read in parallel by `read_records`, which gives the same result
    except for the malformed input documented there. Set `multiline=False` to skip that work if no field
    contains a line break. In those large files, a record over `max_record_bytes` fails the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        multiline: bool = True,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._multiline = multiline
        self._whole_file_bytes = whole_file_bytes
        self._max_record_bytes = max_record_bytes

    def children(self, folder: str) -> dict[str, bool]:
        return self._folder.children(folder)

    def header_line(self, path: str) -> str:
        file = self._first_file(path)
        return self._folder.first_line(file) if file else ""

    def read(self, exports: Sequence[ExportFile], separator: str) -> DataFrame:
        dfs = [
            self._fields(export, separator).withColumn(FILE_PATH, F.lit(export.path))
            for export in exports
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

    def records(
        self, paths: Sequence[str], separator: str, *, numbered: bool = False
    ) -> DataFrame:
        """Read the unparsed records of the given exports using `read_records`."""
        files = {
            path: TextFile(self._readable(path), self._line_end(path)) for path in paths
        }
        return read_records(
            self.spark, files, separator, self._max_record_bytes, numbered=numbered
        )

    def _first_file(self, path: str) -> str | None:
        parent, _, name = path.rpartition("/")
        if not self.children(parent)[name]:
            return path
        return next((f"{path}/{part}" for part in self._folder.data_files(path)), None)

    def _line_end(self, path: str) -> str:
        file = self._first_file(path)
        return self._folder.line_end(file) if file else "\n"

    def _fields(self, export: ExportFile, separator: str) -> DataFrame:
        if (
            self._multiline
            and self._folder.largest_file(export.path) > self._whole_file_bytes
        ):
            return self._split_fields(export, separator)
        reader = self.spark.read.options(
            header=True, sep=separator, multiLine=self._multiline
        )
        return reader.csv(
            as_pattern(self._readable(export.path)), build_string_schema(export.columns)
        )

    def _split_fields(self, export: ExportFile, separator: str) -> DataFrame:
        message = f"{export.path} has a record of over {self._max_record_bytes} bytes; a quote may have been left open"
        terminated_record = append_separator(
            F.coalesce("record", F.raise_error(message)), separator
        )
        df = self.records([export.path], separator).select(
            terminated_record.alias("record")
        )
        num_fields = len(export.columns)
        return (
            df.select(parse_fields("record", num_fields + 1, separator))
            .drop(f"_{num_fields}")
            .toDF(*export.columns)
        )

    def _readable(self, path: str) -> str:
        """Return a location Spark can read. Spark skips hidden files, so those are first copied to a scratch path."""
        if not path.rpartition("/")[2].startswith(HIDDEN_PREFIXES):
            return self._folder.locate(path)
        scratch_path = f"{new_scratch_dir(self.spark, 'export')}/export.csv"
        self._folder.copy_out(path, scratch_path)
        return scratch_path
