"""Jobs and reports over a folder of tables.

Every public function here takes ``(spark, data_dir, **params)``, reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns a DataFrame. Jobs that write (link-table appends, page tables,
reports) write under ``out_dir`` when given, else under a fresh folder in the
session's checkpoint directory, and return what they wrote, read back.
"""
