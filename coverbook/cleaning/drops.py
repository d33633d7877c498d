"""Read the offices' daily drops: validate files, detect malformed lines and clean records."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from coverbook.cleaning import cells
from coverbook.cleaning.layout import FIELDS, MASTER_COLUMNS, NAME_HEADERS
from coverbook.cleaning.tidying import FillValues, fill_missing, concat_text_columns
from coverbook.functions.text import day_number, source_region
from coverbook.operators.joins import broadcast_if_small, semi_join
from coverbook.sources.drop_files import number_lines, scan_lines

VALID_STATUS = "good"

# The lambdas also exclude the projection of all cells from whole-stage code generation, which would
# otherwise emit a single method too large for the JVM to compile.
_HAS_NAME_HEADERS = rf"""array_join(
    transform(array({", ".join(f"cells.{name}" for name in NAME_HEADERS)}), c -> trim(c)), ',', ''
    ) RLIKE r'(?i)^{",".join(NAME_HEADERS.values())}\z'"""
_HAS_ALL_CELLS = "exists(array(cells), c -> c IS NOT NULL)"
_FILE_STATUS = f"""CASE
    WHEN is_header THEN '{VALID_STATUS}'
    WHEN header_fields IS NULL THEN 'no_header'
    WHEN NOT header_fits THEN 'column_count'
    ELSE 'name_columns' END"""


def parse_lines(lines: DataFrame, layout: Mapping[str, str] = FIELDS) -> DataFrame:
    """Parse each line independently, as a header or a record, replacing ``line_text``.

    Adds the field count (``fields``), a valid-header flag (``is_header``), the 26 typed columns
    with nulls for missing or invalid cells, and ``rejected_text`` for lines that are not records.
    """
    is_record = f"fields <=> {len(layout)}"
    has_name_parts = NAME_HEADERS.keys() <= layout.keys()
    counted_df = lines.withColumn(
        "fields", cells.count_fields("line_text", len(layout))
    )
    record = when(expr(is_record), cells.split_record("line_text", layout))
    typed_df = counted_df.withColumn("cells", record).select(
        expr("* EXCEPT (line_text, cells)"),
        expr(f"{_HAS_NAME_HEADERS if has_name_parts else _HAS_ALL_CELLS} AS is_header"),
        expr(f"if({is_record}, NULL, line_text) AS rejected_text"),
        *[
            cells.parse_cell(f"cells.{name}", dtype).alias(name)
            for name, dtype in layout.items()
        ],
    )
    return (
        concat_text_columns(typed_df, list(NAME_HEADERS), "customer_name")
        if has_name_parts
        else typed_df
    )


class Drops:
    """A set of daily drop files.

    A file is *valid* if its first line has 29 fields and the four name headers. Any other line is
    a *record* if it has 29 well-formed fields, and otherwise empty or *malformed*. Files with
    customer names already merged use the `MASTER_COLUMNS` layout: 26 fields, with any header.
    """

    def __init__(
        self,
        parsed_lines: DataFrame,
        valid_file_col: str | None = None,
        fill: FillValues = FillValues(),
    ):
        """``valid_file_col`` optionally names an existing column flagging lines of valid files."""
        self._lines = parsed_lines
        self._in_good_file = valid_file_col
        self._fill = fill

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Drops":
        """Build from a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""
        return cls(parse_lines(lines))

    @classmethod
    def from_scan(
        cls, scan_df: DataFrame, folder: str, layout: Mapping[str, str] = FIELDS
    ) -> "Drops":
        """Build from `scan_lines` output for ``folder``, eagerly reading and parsing it once."""
        lines = number_lines(parse_lines(scan_df, layout), folder, "is_header")
        return cls(lines, "file_is_header")

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, layout: Mapping[str, str] = FIELDS
    ) -> "Drops":
        """Read the CSV files in ``folder``."""
        return cls.from_scan(scan_lines(spark, folder), folder, layout)

    def filled_with(self, fill: FillValues) -> "Drops":
        """Return a copy that uses the given fill values for its `cleaned` records."""
        return Drops(self._lines, self._in_good_file, fill)

    @cached_property
    def _headers(self) -> DataFrame:
        return self._lines.filter("line_no = 1").selectExpr(
            "file_name",
            "fields AS header_fields",
            "rejected_text IS NULL AS header_fits",
            "is_header",
        )

    @cached_property
    def _body(self) -> DataFrame:
        return self._lines.filter("line_no <> 1")

    @cached_property
    def good_files(self) -> DataFrame:
        """The ``file_name`` of each valid file."""
        return self._headers.filter("is_header").select("file_name")

    @cached_property
    def files(self) -> DataFrame:
        """Each file's status (``verdict``) and its record, malformed line and empty line counts."""
        body = self._body.selectExpr("file_name", "rejected_text", "true AS in_body")
        file_stats = (
            body.unionByName(self._headers, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.max("header_fields").alias("header_fields"),
                F.max("header_fits").alias("header_fits"),
                F.max("is_header").alias("is_header"),
                (count("in_body") - count("rejected_text")).alias("records"),
                expr("count_if(rejected_text <> '') AS broken_lines"),
                expr("count_if(rejected_text = '') AS empty_lines"),
            )
        )
        return file_stats.select(
            "file_name",
            source_region("file_name").alias("source_region"),
            day_number("file_name").alias("day_number"),
            "header_fields",
            expr(_FILE_STATUS).alias("verdict"),
            "records",
            "broken_lines",
            "empty_lines",
        )

    @cached_property
    def broken_lines(self) -> DataFrame:
        """The location and text of each malformed line, in both valid and invalid files."""
        malformed_df = self._body.filter("rejected_text <> ''")
        return malformed_df.selectExpr(
            "file_name", "line_no", "rejected_text AS line_text"
        )

    @cached_property
    def records(self) -> DataFrame:
        """The typed records from valid files. Missing and unparseable values are null."""
        records = self._body.filter("rejected_text IS NULL")
        if self._in_good_file:
            records = records.filter(self._in_good_file)
        else:
            records = semi_join(
                records, broadcast_if_small(self.good_files), "file_name"
            )
        return records.selectExpr("file_name", "line_no", *MASTER_COLUMNS)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The `records` with all nulls filled, ready for a table with non-nullable columns."""
        return fill_missing(self.records, self._fill)
