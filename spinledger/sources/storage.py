"""Storage backends for path-based and catalog tables."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from secrets import randbits
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from spinledger.functions.basics import all_of
from spinledger.session import setting
from spinledger.sources.files import Location

CATALOG_PREFIX = "catalog:"

# Characters that Spark escapes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")

# A partition's column values, as strings.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Place:
    """A path or catalog table name, with its format and its shared, reader and writer options."""

    address: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    reading: Mapping[str, str] = field(default_factory=dict)
    writing: Mapping[str, str] = field(default_factory=dict)
    in_catalog: bool = False

    @classmethod
    def of(cls, spec: "Place | str", format: str = "parquet") -> "Place":
        """Parse a spec like ``/data/history``, ``/data/top?format=orc`` or ``catalog:db.plays``."""
        if isinstance(spec, Place):
            return spec
        address, _, query_string = spec.partition("?")
        options = dict(parse_qsl(query_string))
        name = address.removeprefix(CATALOG_PREFIX)
        return cls(
            name, options.pop("format", format), options, in_catalog=name != address
        )

    def read(self, spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
        """Read the data, with at least the columns in ``schema`` and any partition columns."""
        reader = spark.read.options(**self.options).options(**self.reading)
        if self.in_catalog:
            return reader.table(self.address)
        if paths:
            reader = reader.option("basePath", self.address)
        return reader.load(list(paths) or self.address, self.format, schema)

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        return (
            writer.format(self.format).options(**self.options).options(**self.writing)
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match a schema. Missing columns become null."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({quoted_names.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]
    return df.selectExpr(*casts)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0), schema).limit(0)


def partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrameWriter:
    """Return a partitioned writer that produces a small number of evenly sized files."""
    return _rebalanced_writer(df, partition_by, order).partitionBy(*partition_by)


def _rebalanced_writer(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrameWriter:
    """Return a writer rebalanced so that small partitions use one task and large ones use many."""
    if partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *order
        )
    # A random attempt ID prevents this write from committing task output that a crashed write
    # left in the same directory.
    return df.write.option("mapreduce.job.application.attempt.id", randbits(31))


@dataclass(frozen=True)
class PathLocation:
    """Path-based table storage with one subdirectory per partition."""

    spark: SparkSession
    place: Place
    schema: StructType
    partition_by: tuple[str, ...]

    @property
    def location(self) -> Location:
        return Location(self.spark, self.place.address)

    def exists(self) -> bool:
        return any(self.location.names("[!._]*"))

    def has_layout(self) -> bool:
        """Return whether the existing data, if any, is partitioned as declared."""
        first_entry = next(self.location.names("[!._]*"), None)
        return not (first_entry and self.partition_by) or first_entry.startswith(
            f"{self.partition_by[0]}="
        )

    def load(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        directories = (
            [self.location] if partitions is None else map(self._folder, partitions)
        )
        if not (
            paths := [directory.path for directory in directories if directory.exists()]
        ):
            return empty_dataframe(self.spark, self.schema)
        return self.place.read(self.spark, self.schema, *paths).selectExpr(
            *self.schema.names
        )

    def save(self, df: DataFrame, overwrite_mode: str | None = None) -> None:
        """Append rows, or overwrite all (``static``) or only matching (``dynamic``) partitions."""
        writer = self.place.configure(partitioned_writer(df, self.partition_by)).mode(
            "append"
        )
        if overwrite_mode:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            )
        writer.save(self.place.address)

    def clear(self, partition: Partition) -> None:
        """Truncate a partition by overwriting it with an empty DataFrame."""
        if (directory := self._folder(partition)).exists():
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            self.place.configure(empty_df.write).mode("overwrite").save(directory.path)

    def _folder(self, partition: Partition) -> Location:
        escaped_values = (
            _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in partition
        )
        segments = [
            f"{column}={value}"
            for column, value in zip(self.partition_by, escaped_values)
        ]
        return Location(
            self.spark, "/".join([self.place.address.rstrip("/"), *segments])
        )


@dataclass(frozen=True)
class CatalogLocation:
    """Storage backed by a catalog table, which is created on first write."""

    spark: SparkSession
    place: Place
    schema: StructType
    partition_by: tuple[str, ...]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.place.address)

    def has_layout(self) -> bool:
        """Return whether the table, if it exists, has exactly the declared columns."""
        table_name = self.place.address
        return not self.exists() or set(self.spark.table(table_name).columns) == set(
            self.schema.names
        )

    def load(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        if not self.exists() or partitions == []:
            return empty_dataframe(self.spark, self.schema)
        df = conform_to_schema(self.place.read(self.spark, self.schema), self.schema)
        return df if partitions is None else df.filter(self._is_in(partitions))

    def save(self, df: DataFrame, overwrite_mode: str | None = None) -> None:
        table_name = self.place.address
        if not self.exists():
            create_writer = empty_dataframe(self.spark, self.schema).write.partitionBy(
                *self.partition_by
            )
            self.place.configure(create_writer).saveAsTable(table_name)
        # insertInto resolves columns by position and only honors the session's overwrite mode.
        aligned_df = df.select(*self.spark.table(table_name).columns)
        overwrite_conf = (
            "spark.sql.sources.partitionOverwriteMode",
            overwrite_mode or "dynamic",
        )
        with setting(df.sparkSession, *overwrite_conf):
            writer = self.place.configure(
                _rebalanced_writer(aligned_df, self.partition_by)
            )
            writer.insertInto(table_name, overwrite=bool(overwrite_mode))
        self.spark.catalog.refreshTable(table_name)

    def clear(self, partition: Partition) -> None:
        partition_spec = ", ".join(
            f"{c} = '{value}'" for c, value in zip(self.partition_by, partition)
        )
        nulls = ", ".join(["NULL"] * (len(self.schema) - len(partition)))
        statement = f"INSERT OVERWRITE IDENTIFIER(?) PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        self.spark.sql(statement, args=[self.place.address])

    def _is_in(self, partitions: Sequence[Partition]) -> Column:
        """Combine per-column IN filters, which enable pruning, with an exact partition match."""
        pruning_filters = [
            col(name).isin(
                [lit(value).cast(self.schema[name].dataType) for value in values]
            )
            for name, values in zip(self.partition_by, map(set, zip(*partitions)))
        ]
        exact_match = concat_ws("/", *self.partition_by).isin(
            list(map("/".join, partitions))
        )
        return all_of([*pruning_filters, exact_match])
