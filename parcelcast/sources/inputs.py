"""Input table readers. Each table is a file or directory named ``<name>.parquet`` or ``<name>.csv`` (with a header)."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelcast.operators.columns import cast_columns, require_columns
from parcelcast.operators.impute import nan_to_null
from parcelcast.operators.reshape import union_batches
from parcelcast.operators.snapshots import MONTH_LABEL_PATTERN, SNAPSHOT, Period
from parcelcast.sources import files, schemas
from parcelcast.sources.csv_files import read_lines, scan_csv
from parcelcast.sources.schemas import BATCH, FILE_POS, LABEL, PARCEL, SALE_ID, YEARS

# Header of the parcel ID column in forecast files and the scoring template.
PARCEL_HEADER = "ParcelId"


@dataclass(frozen=True)
class TableNames:
    """Names of the input tables that a job reads.

    Attributes:
        years: Years with a tax roll snapshot and a sales table. Single-year jobs use the first.
        properties_table: Name pattern of the yearly tax roll tables.
        sales_table: Name pattern of the yearly sales tables.
        template_table: Name of the table listing the parcels to score.
    """

    years: Sequence[int] = YEARS
    properties_table: str = "properties_{year}"
    sales_table: str = "transactions_{year}"
    template_table: str = "scoring_template"


DEFAULT_TABLES = TableNames()


@dataclass(frozen=True)
class Inputs:
    """Typed reader for the tables in an input directory. Converts NaN to null, except in raw table reads."""

    spark: SparkSession
    folder: str
    names: TableNames = DEFAULT_TABLES
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def table(
        self, name: str, schema: StructType, position_col: str | None = None
    ) -> DataFrame:
        """Read a raw table, raising if a column in ``schema`` is missing. Extra columns are preserved.

        CSV tables are parsed only on first access, with ``position_col`` derived from the line order.
        """
        if name not in self._opened:
            self._opened[name] = self._open(name, schema, position_col)
        return self._opened[name]

    def _open(
        self, name: str, schema: StructType, position_col: str | None
    ) -> DataFrame:
        path = f"{self.folder}/{name}"
        if files.exists(self.spark, f"{path}.parquet"):
            df = self.spark.read.parquet(f"{path}.parquet")
        elif files.exists(self.spark, f"{path}.csv"):
            df = scan_csv(
                self.spark,
                f"{path}.csv",
                schema,
                rename={PARCEL_HEADER: PARCEL},
                position=position_col,
            )
        else:
            raise FileNotFoundError(f"Found neither {path}.parquet nor {path}.csv")
        require_columns(df, schema.names, name)
        actual_types = dict(df.dtypes)
        expected_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        casts = {
            column: dtype
            for column, dtype in expected_types.items()
            if actual_types[column] != dtype
        }
        return cast_columns(df, casts) if casts else df

    def snapshot(self, year: int) -> DataFrame:
        """Return the tax roll snapshot for ``year``, with one row per parcel."""
        return nan_to_null(self.stored_snapshot(year))

    def snapshots(self) -> DataFrame:
        """Return the union of all tax roll snapshots, with the year in the ``snapshot`` column."""
        return nan_to_null(
            union_batches(
                {year: self.stored_snapshot(year) for year in self.names.years},
                SNAPSHOT,
            )
        )

    def sales(self, year: int | None = None) -> DataFrame:
        """Return the sales table for ``year``, or the union of all years with the source year in ``batch``."""
        if year is not None:
            return nan_to_null(self.stored_sales(year))
        return nan_to_null(
            union_batches(
                {year: self.stored_sales(year) for year in self.names.years}, BATCH
            )
        )

    def labelled_sales(self, year: int | None = None) -> DataFrame:
        """Return :meth:`sales`, excluding rows with a null label (pricing error)."""
        return self.sales(year).dropna(subset=LABEL)

    def template(self) -> DataFrame:
        """Return the parcels to score and their row positions in the forecast file."""
        return self.stored_template().select(PARCEL, FILE_POS)

    def template_periods(self) -> list[Period]:
        """Return the periods parsed from template columns named ``yyyyMM`` or ``myyyyMM``."""
        labels = (name.removeprefix("m") for name in self.stored_template().columns)
        return [
            Period.of(label)
            for label in labels
            if re.fullmatch(MONTH_LABEL_PATTERN, label)
        ]

    def has_lines(self, name: str) -> bool:
        """Return whether a source named ``name`` exists for :meth:`lines` to read."""
        return any(
            files.exists(self.spark, f"{self.folder}/{name}{suffix}")
            for suffix in ("", ".parquet")
        )

    def lines(self, name: str) -> DataFrame:
        """Read raw CSV lines from ``<name>.parquet``, falling back to the files in the ``<name>`` directory."""
        if files.exists(self.spark, f"{self.folder}/{name}.parquet"):
            return self.table(name, schemas.LINES).select(*schemas.LINES.names)
        return read_lines(self.spark, f"{self.folder}/{name}")

    def stored_snapshot(self, year: int) -> DataFrame:
        """Return the raw tax roll snapshot for ``year``."""
        return self.table(
            self.names.properties_table.format(year=year), schemas.PROPERTIES, FILE_POS
        )

    def stored_sales(self, year: int) -> DataFrame:
        """Return the raw sales table for ``year``."""
        return self.table(
            self.names.sales_table.format(year=year), schemas.SALES, SALE_ID
        )

    def stored_template(self) -> DataFrame:
        """Return the raw scoring template, including its placeholder columns."""
        return self.table(self.names.template_table, schemas.TEMPLATE, FILE_POS)

    def stored_tables(self, years: Sequence[int]) -> dict[str, DataFrame]:
        """Return the raw snapshots and sales for ``years``, plus the template, keyed by table name."""
        return {
            **{
                self.names.properties_table.format(year=year): self.stored_snapshot(
                    year
                )
                for year in years
            },
            **{
                self.names.sales_table.format(year=year): self.stored_sales(year)
                for year in years
            },
            self.names.template_table: self.stored_template(),
        }
