"""Tables by name: fixed-schema reads, SQL views and previews."""

from wardstat.tables import TABLE_SCHEMAS, preview, read_table, register_views


def test_views_expose_every_table_to_sql(spark, sf0001):
    names = register_views(spark, sf0001)
    assert set(names) == set(TABLE_SCHEMAS)
    n = spark.sql("SELECT count(*) AS n FROM visit_record WHERE flag = 1").first()["n"]
    assert n == read_table(spark, sf0001, "visit_record").filter("flag = 1").count()
    joined = spark.sql(
        "SELECT count(*) AS n FROM visit_record v JOIN reimbursement r ON v.recordid = r.recordid"
    ).first()["n"]
    assert joined > 0


def test_preview_is_ordered_and_bounded(spark, sf0001):
    rows = preview(read_table(spark, sf0001, "history_totals"), 5, ["hospitalid"]).collect()
    ids = [r["hospitalid"] for r in rows]
    assert len(ids) == 5 and ids == sorted(ids)
