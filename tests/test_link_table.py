"""The link table loses and repeats nothing, wherever a job stops."""

from __future__ import annotations

from collections import Counter

import pytest

from linkstats.plans import jobs, links
from linkstats.sources.link_table import LinkTable
from linkstats.sources.tables import Tables


def _bag(df):
    return Counter(r.link for r in df.select("link").collect())


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def completed(spark, sf_dir):
    """The stored links and one copy of the extracted ones."""
    return _bag(Tables(spark, sf_dir).external_links) + _bag(jobs.extract_job(spark, sf_dir))


@pytest.mark.parametrize("stop_at", ["base", "00000", "00002"])
def test_resume_after_a_stop_before_a_commit(spark, sf_dir, tmp_path, monkeypatch, completed, stop_at):
    commit = LinkTable.commit

    def stop(self, batch_id, paths, notes=None):
        if batch_id.endswith(stop_at):
            raise Stopped
        commit(self, batch_id, paths, notes)

    monkeypatch.setattr(LinkTable, "commit", stop)
    with pytest.raises(Stopped):
        jobs.extract_resume_after_stop(spark, sf_dir, table_dir=str(tmp_path))
    monkeypatch.setattr(LinkTable, "commit", commit)
    assert _bag(jobs.extract_resume_after_stop(spark, sf_dir, table_dir=str(tmp_path))) == completed


def test_resume_with_another_number_of_units(spark, sf_dir, tmp_path, completed):
    run = lambda **how: jobs.extract_resume_after_stop(spark, sf_dir, table_dir=str(tmp_path), **how)
    assert _bag(run(n_units=3, stop_after=1)) != completed
    assert _bag(run(n_units=7)) == completed
    n = len(LinkTable(spark, str(tmp_path)).committed())
    assert _bag(run()) == completed
    assert len(LinkTable(spark, str(tmp_path)).committed()) == n


def test_equal_appends_add_up_and_a_named_batch_is_replaced(spark, sf_dir, tmp_path):
    stored = _bag(Tables(spark, sf_dir).external_links)
    once = _bag(links.link_table_append(spark, sf_dir, table_dir=str(tmp_path))) - stored
    assert once and _bag(links.link_table_append(spark, sf_dir, table_dir=str(tmp_path))) == stored + once + once
    table = LinkTable(spark, str(tmp_path))
    for text in ("a", "b"):
        table.append(spark.createDataFrame([(text,), (None,)], "link string"), "named")
    assert _bag(table.batch("named")) == Counter("b")


def test_a_run_without_links(spark, sf_dir, tmp_path):
    assert jobs.extract_job(spark, sf_dir, domain="zz", table_dir=str(tmp_path)).count() == 0
    assert LinkTable(spark, str(tmp_path / "new")).create().scan().count() == 0
