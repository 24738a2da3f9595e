"""Readers for ISO-8859-1 CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode

from tillroll.filesystem import find_first_data_file, require_path, has_file_signature
from tillroll.sources.csv_records import CHUNK_BYTES, assemble_records

ENCODING = "ISO-8859-1"

_PARQUET_SIGNATURE = b"PAR1"


def is_parquet_input(spark: SparkSession, path: str) -> bool:
    """Check whether the input is Parquet rather than text, based on its first file. Raises if the path is missing."""
    require_path(spark, path)
    sample = find_first_data_file(spark, path)
    return sample is not None and (
        sample.endswith(".parquet")
        or has_file_signature(spark, sample, _PARQUET_SIGNATURE)
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, encoding: str = ENCODING
) -> DataFrame:
    """Read a trusted CSV file, such as a lookup, with a positional or inferred schema. Fails on malformed records."""
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        encoding=encoding,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )


def read_csv_records(
    spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read untrusted CSV files as unparsed records with columns ``file_name, record_no, record_text``.

    ``file_name`` is relative to ``path``, and the header is record 0. An unreadable file fails the job.
    """
    return decode_records(assemble_records(scan_lines(spark, path), path, piece_bytes))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read lines from the compressed or uncompressed text files at ``path``."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def decode_records(raw_records_df: DataFrame) -> DataFrame:
    """Decode the binary ``raw_record`` column into ``record_text``."""
    return raw_records_df.select(
        "file_name", "record_no", decode("raw_record", ENCODING).alias("record_text")
    )
