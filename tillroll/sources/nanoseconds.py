"""Read Parquet files with nanosecond timestamps, for which Spark has no native type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.filesystem import find_first_data_file
from tillroll.functions.times import from_nanoseconds
from tillroll.sources.tables import read_parquet

# Lets Spark read nanosecond timestamps as plain integers. It must stay set until the read has executed.
NANOSECONDS_AS_INTEGERS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}

_SUFFIX = "_ns"


def read_with_microsecond_timestamps(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive with every nanosecond column rounded down to a microsecond timestamp.

    A nanosecond column is either declared as such in the Parquet schema, or a plain integer whose name ends in
    ``_ns``; the suffix is dropped. Declared columns require ``NANOSECONDS_AS_INTEGERS`` in the session config.
    """
    archive = read_parquet(spark, path)
    declared_columns = _declared_nanosecond_columns(
        spark, find_first_data_file(spark, path)
    )
    return archive.select(
        *(
            (
                from_nanoseconds(name).alias(name.removesuffix(_SUFFIX))
                if dtype == "bigint"
                and (name in declared_columns or name.endswith(_SUFFIX))
                else col(f"`{name}`")
            )
            for name, dtype in archive.dtypes
        )
    )


def _declared_nanosecond_columns(spark: SparkSession, file_path: str) -> set[str]:
    jvm = spark._jvm
    input_file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file_path), spark._jsc.hadoopConfiguration()
    )
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(input_file)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {
            field.getName()
            for field in fields
            if "TIMESTAMP(NANOS" in str(field.getLogicalTypeAnnotation())
        }
    finally:
        reader.close()
