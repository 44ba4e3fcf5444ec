"""Read Parquet files with provider column names, using input splits to support any file size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type

from marketlake.operators.joins import lookup_join, union_all
from marketlake.session import shuffle_partitions
from marketlake.sources import files
from marketlake.sources.payloads import FILE_COLUMNS, Payload
from marketlake.sources.scratch import held, materialize
from marketlake.sources.tables import empty_frame

_MAGIC = b"PAR1"
_TAIL_BYTES = 8


@contextmanager
def parsed_files(listing: DataFrame, payload: Payload) -> Iterator[DataFrame]:
    """Parse each `path` in `listing` and yield a DataFrame that is valid within the context.

    Files may have different schemas. `status` is `corrupt`, `empty` or `ok`. A file that returns
    fewer rows than its footer declares is marked corrupt, and all of its rows are discarded.
    """
    spark = listing.sparkSession
    listing = materialize(listing.select("path", *FILE_COLUMNS))
    paths_by_schema = defaultdict(list)
    expected_counts = {}
    for (path,) in listing.select("path").collect():
        if footer := _read_footer(spark, path):
            expected_counts[path] = (
                footer.metadata.num_rows if footer.metadata.num_columns else 0
            )
            if expected_counts[path]:
                paths_by_schema[pa.struct(list(footer.schema_arrow))].append(path)

    scan_session = _case_sensitive_session(spark)
    empty_df = empty_frame(scan_session, payload.spec)
    empty_df = empty_df.select(
        F.col("folder").alias("path"), "item_no", *payload.fields
    )
    scans = [
        _scan(scan_session, paths, schema, payload)
        for schema, paths in paths_by_schema.items()
    ]
    footer_counts = {
        "path": pa.array(list(expected_counts), pa.string()),
        "n_stated": pa.array(list(expected_counts.values()), pa.int64()),
    }
    n_read = F.zeroifnull("count")
    n_records = F.col("n_records")
    status = (
        F.when(n_records > 0, "ok").when(n_records == 0, "empty").otherwise("corrupt")
    )
    with held(union_all([empty_df, *scans]), spark) as df:
        status_df = materialize(
            listing.join(spark.createDataFrame(pa.table(footer_counts)), "path", "left")
            .join(df.groupBy("path").count(), "path", "left")
            .withColumn("n_records", F.when(n_read == F.col("n_stated"), n_read))
            .withColumn("status", status)
        )
        valid_df = lookup_join(
            df, status_df.where("status = 'ok'"), ["path"], spread_by="item_no"
        )
        yield union_all([valid_df, status_df.where("status != 'ok'")]).drop("path")


def _read_footer(spark: SparkSession, path: str) -> pq.ParquetFile | None:
    """Read only a file's footer (schema and row count). Return None if it is unreadable."""
    try:
        tail = files.read_tail(spark, path, _TAIL_BYTES)
        if not tail.endswith(_MAGIC):
            return None
        footer_length = int.from_bytes(tail[:4], "little", signed=True)
        footer = pa.BufferReader(
            _MAGIC + files.read_tail(spark, path, footer_length + _TAIL_BYTES)
        )
        return pq.ParquetFile(footer, coerce_int96_timestamp_unit="us")
    except (pa.ArrowException, OSError, Py4JJavaError):
        return None


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a copy of `spark` that is case-sensitive (`T` vs. `t`) and ignores corrupt files."""
    settings = {
        name: value for name, value in spark.conf.getAll.items() if "spark.sql." in name
    }
    settings |= {
        "spark.sql.caseSensitive": "true",
        "spark.sql.files.ignoreCorruptFiles": "true",
        "spark.sql.legacy.parquet.nanosAsLong": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": shuffle_partitions(
            spark
        ),
    }
    session = spark.newSession()
    for name in filter(spark.conf.isModifiable, settings):
        session.conf.set(name, settings[name])
    return session


def _scan(
    spark: SparkSession, paths: list[str], file_schema: pa.DataType, payload: Payload
) -> DataFrame:
    """Read files that share a schema into typed records, adding `path` and `item_no`."""
    source_types = {field.name: field.type for field in file_schema}
    read_schema, columns = StructType(), []
    for alias, (name, kind) in payload.fields.items():
        source_type = source_types.get(name, pa.string())
        read_schema.add(name, _to_spark_type(source_type))
        columns.append(
            kind.convert(_coerce_to_type(F.col(name), source_type, kind.raw)).alias(
                alias
            )
        )
    reader = spark.read.schema(read_schema).option("recursiveFileLookup", True)
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return reader.parquet(*map(files.literally, paths)).select(
        F.url_decode(uri).alias("path"),
        F.col("_metadata.row_index").cast("int").alias("item_no"),
        *columns,
    )


def _is_list(dtype: pa.DataType) -> bool:
    return isinstance(dtype, (pa.ListType, pa.LargeListType, pa.FixedSizeListType))


def _to_spark_type(dtype: pa.DataType) -> DataType:
    """Map an Arrow type to a type Spark can read it as, even if there is no direct equivalent."""
    if pa.types.is_dictionary(dtype):
        return _to_spark_type(dtype.value_type)
    if pa.types.is_map(dtype):
        return MapType(_to_spark_type(dtype.key_type), _to_spark_type(dtype.item_type))
    if _is_list(dtype):
        return ArrayType(_to_spark_type(dtype.value_type))
    if pa.types.is_struct(dtype):
        return StructType(
            [StructField(field.name, _to_spark_type(field.type)) for field in dtype]
        )
    if pa.types.is_uint64(dtype):
        return DecimalType(20)
    if pa.types.is_null(dtype) or pa.types.is_time32(dtype):
        return IntegerType()
    is_int64_temporal = (
        pa.types.is_time64(dtype) or pa.types.is_duration(dtype) or _is_nanos(dtype)
    )
    if is_int64_temporal or pa.types.is_unsigned_integer(dtype):
        return LongType()
    if pa.types.is_float16(dtype) or isinstance(dtype, pa.BaseExtensionType):
        return _to_spark_type(getattr(dtype, "storage_type", pa.binary()))
    return from_arrow_type(dtype, prefer_timestamp_ntz=True)


def _is_nanos(dtype: pa.DataType) -> bool:
    return pa.types.is_timestamp(dtype) and dtype.unit == "ns"


def _coerce_to_type(
    value: Column, from_type: pa.DataType, to_type: pa.DataType
) -> Column:
    """Coerce `value` to `to_type`, with scalars as strings and incompatible values as null."""
    if _is_list(to_type) and _is_list(from_type) and not pa.types.is_map(from_type):
        return F.transform(
            value,
            lambda item: _coerce_to_type(
                item, from_type.value_type, to_type.value_type
            ),
        )
    if pa.types.is_struct(to_type) and pa.types.is_struct(from_type):
        source_fields = {
            field.name: (value[field.name], field.type) for field in from_type
        }
        fields = [
            _coerce_to_type(
                *source_fields.get(field.name, (value, pa.null())), field.type
            ).alias(field.name)
            for field in to_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if (
        pa.types.is_nested(to_type)
        or pa.types.is_nested(from_type)
        or pa.types.is_null(from_type)
    ):
        value = F.lit(None)
    elif pa.types.is_floating(from_type):
        value = (
            _decode_float16(value)
            if pa.types.is_float16(from_type)
            else value.cast("double")
        )
    elif _to_spark_type(from_type) == BinaryType():
        value = F.lit(None)
    elif _is_nanos(from_type):
        micros = F.call_function("div", value, F.lit(1000))
        value = F.timestamp_add(
            "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
        )
    return value.cast(from_arrow_type(to_type))


def _decode_float16(value: Column) -> Column:
    """Decode a little-endian 16-bit float. Return null for NaN and infinity."""
    swapped = F.conv(F.hex(value), 16, 10).cast("int")
    bits = swapped % 256 * 256 + F.shiftright(swapped, 8)
    exponent = F.shiftright(bits, 10) % 32
    sign = 1 - 2 * F.shiftright(bits, 15)
    mantissa = bits % 1024 + F.when(exponent > 0, 1024).otherwise(0)
    return F.when(
        exponent < 31, sign * mantissa * F.pow(2.0, F.greatest(exponent, F.lit(1)) - 25)
    )
