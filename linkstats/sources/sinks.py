"""Report sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet",)


def check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; only 'parquet' is written")


def website_parquet_sink(report: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``report`` to ``path`` as Parquet, replacing earlier output, and
    return the rows read back. Any other format fails before writing."""
    check_format(fmt)
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)
