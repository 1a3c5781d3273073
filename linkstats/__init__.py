"""Outbound-link analytics over web crawls, built on Spark DataFrames.

The package selects captures from a crawl's capture index, reads their
pages out of WARC archive members, finds the links that point to other
sites, ranks the target websites by incoming link count, and enriches each
website with a registration country, a category and a domain age by joining
lookup tables.

Layout:

* ``functions``  column expressions (URL patterns, IPv4, dates, index lines)
* ``sources``    table readers, archive fetch and WARC decoding, link-table
                 storage (Parquet folders and JDBC), report sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs and reports that read a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
