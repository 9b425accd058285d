"""TSV extract round trips, rolled files, typed batch tables and the archive."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import rows
from wardstat import schemas
from wardstat.plans import staging
from wardstat.sources import staged
from wardstat.sources.sinks import archive_batch, read_archive, tsv_lines


def _extract_rows(spark):
    visits = rows.visits_df(spark).withColumn("batch_date", F.lit(dt.date(2018, 7, 1)))
    odd = [("n1", None, None, None, None, None, None, None, None, None, dt.date(2018, 7, 1))]
    visits = visits.unionByName(spark.createDataFrame(odd, schemas.VISIT_EXTRACT))
    payments = rows.payments_df(spark).withColumn("batch_date", F.lit(dt.date(2018, 7, 1)))
    return visits, payments


def test_extract_round_trip(spark):
    visits, payments = _extract_rows(spark)
    folder = f"{tempfile.mkdtemp()}/staging"
    staging.extract_increment(visits, payments, folder, "2018-07-01")
    v, p = staging.read_staging(spark, folder)
    assert v.count() == len(rows.VISITS) + 1 and p.count() == len(rows.PAYMENTS)
    assert "n1\t\t\t\t\t\t\t\t\t" in {r["line"] for r in v.collect()}
    parsed = staged.parse_visit_lines(v.filter(~F.col("line").startswith("n1")))
    assert sorted(map(tuple, parsed.collect())) == sorted(rows.VISITS)
    assert sorted(map(tuple, staged.parse_payment_lines(p).collect())) == sorted(rows.PAYMENTS)


def test_extract_refuses_an_existing_folder(spark):
    visits, payments = _extract_rows(spark)
    folder = f"{tempfile.mkdtemp()}/staging"
    staging.extract_increment(visits, payments, folder, "2018-07-01")
    with pytest.raises(FileExistsError):
        staging.extract_increment(visits, payments, folder, "2018-07-01")


def test_money_and_negative_values_format(spark):
    df = spark.createDataFrame(
        [("a", rows.money(-5), dt.date(2020, 1, 2), 7)], "id string, m decimal(18,2), d date, n int"
    )
    assert tsv_lines(df).first()["line"] == "a\t-5.00\t2020-01-02\t7"


def test_rolled_files_hold_at_most_r_lines_and_append(spark):
    folder = f"{tempfile.mkdtemp()}/rolled"
    visits = rows.visits_df(spark).repartition(1)
    staging.write_rolled_tsv(visits, folder, rows_per_file=3)
    first = set(glob.glob(f"{folder}/part-*"))
    staging.write_rolled_tsv(visits, folder, rows_per_file=3)
    after = set(glob.glob(f"{folder}/part-*"))
    assert first < after
    for path in after:
        with open(path) as fh:
            assert len(fh.read().splitlines()) <= 3
    assert spark.read.text(folder).count() == 2 * len(rows.VISITS)


def test_stored_batch_rerun_replaces_only_its_date(spark):
    root = f"{tempfile.mkdtemp()}/batches"
    v = rows.lines_df(spark, rows.visit_lines())
    p = rows.lines_df(spark, rows.payment_lines())
    staging.store_staged_batch(v, p, root, "2018-07-01")
    staging.store_staged_batch(v.limit(2), p, root, "2018-07-08")
    staging.store_staged_batch(v.limit(3), p, root, "2018-07-01")
    assert staging.read_stored_batch(spark, root, "visits", "2018-07-01").count() == 3
    assert staging.read_stored_batch(spark, root, "visits", "2018-07-08").count() == 2
    assert staging.read_stored_batch(spark, root, "payments", "2018-07-01").count() == len(rows.PAYMENTS)


def test_archive_rerun_overwrites_only_that_batch(spark):
    root = f"{tempfile.mkdtemp()}/archive"
    v = rows.lines_df(spark, rows.visit_lines())
    p = rows.lines_df(spark, rows.payment_lines())
    archive_batch(v, p, root, "2018-07-01", "b1")
    archive_batch(v.limit(1), p.limit(1), root, "2018-07-01", "b2")
    archive_batch(v, p, root, "2018-07-01", "b1")
    got = read_archive(spark, root, "2018-07-01")
    counts = {r["batch_id"]: r["count"] for r in got.groupBy("batch_id").count().collect()}
    assert counts == {"b1": len(rows.VISITS) + len(rows.PAYMENTS), "b2": 2}
    assert sorted(r["line"] for r in got.filter("kind = 'record' and batch_id = 'b1'").collect()) == sorted(
        x for (x,) in rows.visit_lines()
    )
    assert os.path.isdir(f"{root}/run_date=2018-07-01/batch_id=b1")


def test_current_visit_table_laws(spark, sf0001):
    from wardstat.operators.history import latest_visit_versions
    from wardstat.tables import read_table

    visits = read_table(spark, sf0001, "visit_record")
    once = latest_visit_versions(visits)
    assert sorted(map(tuple, latest_visit_versions(once).collect())) == sorted(map(tuple, once.collect()))
    cut = F.lit(dt.date(2025, 6, 30))
    first, second = visits.filter(F.col("batch_date") <= cut), visits.filter(F.col("batch_date") > cut)
    stepwise = latest_visit_versions(latest_visit_versions(first).unionByName(second))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, once.collect()))


def test_incremental_visit_upsert_equals_recomputation(spark, sf0001):
    from wardstat.operators.history import latest_visit_versions, merge_visit_versions
    from wardstat.tables import read_table

    visits = read_table(spark, sf0001, "visit_record")
    cut = F.lit(dt.date(2026, 6, 28))
    current = latest_visit_versions(visits.filter(F.col("batch_date") <= cut))
    merged = merge_visit_versions(current, visits.filter(F.col("batch_date") > cut))
    expected = latest_visit_versions(visits)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_reruns_without_payments_leave_none(spark, tmp_path):
    v, p = rows.lines_df(spark, rows.visit_lines()[:1]), rows.lines_df(spark, rows.payment_lines()[:1])
    archive, batches = str(tmp_path / "archive"), str(tmp_path / "batches")
    for payments in (p, p.limit(0)):
        archive_batch(v, payments, archive, "2018-07-01", "b1")
        staging.store_staged_batch(v, payments, batches, "2018-07-01")
    assert [r["kind"] for r in read_archive(spark, archive).collect()] == ["record"]
    assert staging.read_stored_batch(spark, batches, "payments", "2018-07-01").count() == 0


def test_an_existing_staging_folder_is_refused(spark, tmp_path):
    (tmp_path / "staging").mkdir()
    none = spark.createDataFrame([], schemas.VISIT_EXTRACT), spark.createDataFrame([], schemas.PAYMENT_EXTRACT)
    with pytest.raises(FileExistsError):
        staging.extract_increment(*none, str(tmp_path / "staging"), "2018-07-01")
