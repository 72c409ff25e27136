"""Readers and writers for published outputs, configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer for a new output directory. CSV encodes null as an empty field and an empty string as ``""``."""
    return df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader for output written with :func:`create_writer`."""
    options = dict(_FORMAT_OPTIONS[file_format])
    if file_format == "csv":
        # Empty fields are null for any nullValue. A unique sentinel prevents "" from also being read as null.
        options["nullValue"] = uuid.uuid4().hex
    return spark.read.format(file_format).options(**options)
