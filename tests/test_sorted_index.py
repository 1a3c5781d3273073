"""Looking domains up in the sorted index gives the filter's rows and reads few blocks."""

from __future__ import annotations

from collections import Counter
from glob import glob

import pyarrow.parquet as pq

from linkstats.operators.captures import capture_domain_filter
from linkstats.plans.selection import capture_locators, sorted_index_build
from linkstats.sources.sorted_index import blocks_of_domain, build_sorted_index, domain_captures


def test_stored_index_is_sorted_and_whole(spark, sf_dir, tmp_path):
    rows = sorted_index_build(spark, sf_dir, str(tmp_path), block_rows=10).collect()
    want = [r for r in capture_locators(spark, sf_dir).collect() if r.ok]
    key = lambda r: (r.crawl_id, r.seq, r.filename, r.offset, r.length)
    assert Counter(map(key, rows)) == Counter(map(key, want))
    rows.sort(key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(len(want))) and all(r.block == r.pos // 10 for r in rows)
    order = [(r.host_key.encode(), r.url is not None, (r.url or "").encode(), r.capture_time is not None, str(r.capture_time), r.crawl_id, r.seq) for r in rows]
    assert order == sorted(order)


def test_lookups_equal_the_filter_and_read_their_blocks_alone(spark, tmp_path):
    hosts = ["a.test", "www.a.test", "A.test:80", "b.a.test", "a!x.test", "a-b.test", "xa.test", "test", "a,b.test", "b.test", "", "a.test.org"]
    rows = [(f"http://{h}/{i % 3}" if h else None, None, "c", i, "f", i, 1) for i, h in enumerate(hosts * 40)]
    index = spark.createDataFrame(rows, "url string, capture_time timestamp, crawl_id string, seq long, filename string, offset long, length long")
    build_sorted_index(index, str(tmp_path), block_rows=20, part_blocks=4)
    locators = index.selectExpr("*", "true AS ok")
    for domain in ("a.test", "test", "www.a.test", "B.a.test", "org", "b.test", "none.test", "a"):
        want = Counter(map(tuple, capture_domain_filter(locators, domain).collect()))
        assert Counter(map(tuple, domain_captures(spark, str(tmp_path), domain).collect())) == want, domain
    first_part, last_part, first, last = blocks_of_domain(spark, str(tmp_path), "www.a.test")
    assert last - first <= 3 and last_part - first_part <= 1
    for file in glob(f"{tmp_path}/blocks/part=*/*.parquet"):  # a block is a row group, which a filter on block can skip
        about = pq.ParquetFile(file).metadata
        assert all(about.row_group(i).num_rows <= 20 for i in range(about.num_row_groups))
    plan = domain_captures(spark, str(tmp_path), "www.a.test")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "GreaterThanOrEqual(block" in plan
