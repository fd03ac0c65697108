"""Jobs that write: tables read back equal, and a resumed quote run adds nothing to its own log."""

import pytest
from pyspark.sql import functions as F

from edgecast.plans import collection, ingest
from edgecast.sources import tables


def test_rerun_on_appended_log_computes_nothing(spark, small_dir, tmp_path):
    log = str(tmp_path / "log")
    tables.quote_log(spark, small_dir).write.parquet(log)
    first = collection.quote_collection_resume_job(spark, small_dir, log)
    assert first.where(~F.col("from_log")).count() > 0
    second = collection.quote_collection_resume_job(spark, small_dir, log)
    assert second.where(~F.col("from_log")).count() == 0
    a, b = first.drop("from_log"), second.drop("from_log")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_stopped_run_keeps_its_finished_slices(spark, small_dir, tmp_path, monkeypatch):
    log, appended, append = str(tmp_path / "log"), [], collection.append_to_log
    tables.quote_log(spark, small_dir).write.parquet(log)

    def stops(quotes, *where):
        if len(appended) == 2:
            raise RuntimeError("stopped")
        append(quotes, *where)
        appended.append({row["ticker"] for row in quotes.select("ticker").collect()})

    monkeypatch.setattr(collection, "append_to_log", stops)
    job = collection.Collection(spark, small_dir)
    with pytest.raises(RuntimeError, match="stopped"):
        collection.log_pending_quotes(job, log, slice_days=60)
    monkeypatch.setattr(collection, "append_to_log", append)
    rows = collection.log_pending_quotes(job, log, slice_days=60).collect()
    done = set().union(*appended)
    assert done and {row["ticker"] for row in rows if row["from_log"]} >= done
    assert {row["ticker"] for row in rows if not row["from_log"]} and len(rows) == job.targets.count()


def test_written_table_reads_back_equal(spark, small_dir, tmp_path):
    path = str(tmp_path / "contracts")
    a, b = ingest.contract_ingest(spark, small_dir), ingest.contract_ingest(spark, small_dir, path)
    assert b.inputFiles() and a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_audit_rows_add_up(spark, small_dir, tmp_path):
    for day in ("2026-05-01", "2026-05-02"):
        audit = collection.coverage_audit_job(spark, small_dir, F.lit(day), str(tmp_path / "audit"))
    assert sorted(str(r["run_time"])[:10] for r in audit.collect()) == ["2026-05-01", "2026-05-02"]
