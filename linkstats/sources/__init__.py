"""Readers and writers: project tables, archive ranges and WARC records,
the link table (Parquet folder or JDBC) and the website report sink."""
