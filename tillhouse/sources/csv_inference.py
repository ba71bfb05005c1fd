"""Read a CSV file with an unknown schema, inferring the narrowest type that fits all values in each column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, bool_and, posexplode, when

from tillhouse.checkpoints import materialize
from tillhouse.functions.fields import strict_cast
from tillhouse.functions.quoting import named, quote_name
from tillhouse.functions.time_formats import parse_time
from tillhouse.sources.csv_records import read_csv_file

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss",)


@dataclass(frozen=True)
class CsvDialect:
    """CSV parsing options. With ``trim``, surrounding spaces are stripped first, even from quoted values."""

    delimiter: str = ","
    null_word: str = "NA"
    trim: bool = True
    date_formats: Sequence[str] = DATE_FORMATS
    time_formats: Sequence[str] = TIME_FORMATS

    def value(self, name: str) -> Column:
        """Return the string value of column ``name``, or null if it is empty or equals ``null_word``."""
        text = F.trim(named(name)) if self.trim else named(name)
        return when(~text.isin("", self.null_word), text).alias(name)

    def readings(self, name: str) -> list[Column]:
        """Cast column ``name`` to each candidate type, narrowest first. Values that fail a cast become null."""
        as_bigint, as_double, as_boolean = (
            strict_cast(quote_name(name), data_type, padded=False)
            for data_type in ("bigint", "double", "boolean")
        )
        as_date = parse_time(named(name), self.date_formats, "date")
        as_timestamp = parse_time(named(name), self.time_formats)
        return [as_bigint, as_double, as_date, as_timestamp, as_boolean, named(name)]


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = CsvDialect(),
    header: Sequence[str | None] | None = None,
) -> DataFrame:
    """Read one CSV file, inferring types from all records without sampling. All-null columns remain strings."""
    raw_df = read_csv_file(spark, path, header, delimiter=dialect.delimiter)
    cleaned_df = materialize(raw_df.select(*map(dialect.value, raw_df.columns)))
    cells = cleaned_df.select(
        posexplode(array(*map(named, cleaned_df.columns))).alias("place", "cell")
    ).dropna()
    type_matches = array(
        *[bool_and(candidate.isNotNull()) for candidate in dialect.readings("cell")]
    )
    type_indexes = dict(
        cells.groupBy("place").agg(array_position(type_matches, True) - 1).collect()
    )
    columns = [
        dialect.readings(name)[type_indexes.get(index, -1)].alias(name)
        for index, name in enumerate(cleaned_df.columns)
    ]
    return cleaned_df.select(*columns)
