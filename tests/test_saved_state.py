"""Tables that outlive a run: CSV exports, dashboard periods and stages of changed inputs."""

from __future__ import annotations

import os
import shutil

from shopseg.plans import jobs
from shopseg.plans.segmentation import publish_dashboard
from shopseg.schemas import DASHBOARD_COLUMNS, INPUT_SCHEMAS
from shopseg.sources.files import read_csv, write_csv
from shopseg.sources.storage import input_state, run_dir


def test_csv_keeps_blanks_line_breaks_quotes_and_nulls(spark, tmp_path):
    rows = [(" a ", "x"), ("line\nbreak", None), ('q"uote', ","), (None, "\\")]
    frame = spark.createDataFrame(rows, "a string, b string")
    write_csv(frame, str(tmp_path / "csv"))
    assert sorted(map(repr, read_csv(spark, str(tmp_path / "csv"), frame.schema).collect())) == sorted(map(repr, frame.collect()))


def test_refreshed_period_without_activity_leaves_no_rows(spark, tmp_path):
    columns = [c for c in DASHBOARD_COLUMNS if c != "period_type"]
    table = spark.createDataFrame([("A",), ("B",)], "period_type string").selectExpr("period_type", *[f"'1' AS {c}" for c in columns])
    path = str(tmp_path / "dashboard")
    publish_dashboard(table, path)
    left = publish_dashboard(table.where("false"), path, table.where("period_type = 'A'"))
    assert [r["period_type"] for r in left.collect()] == ["B"]


def test_periods_survive_a_refresh_that_stopped(spark, tmp_path):
    columns = [c for c in DASHBOARD_COLUMNS if c != "period_type"]
    table = spark.createDataFrame([("A",), ("B",), ("C",)], "period_type string").selectExpr("period_type", *[f"'1' AS {c}" for c in columns])
    path = tmp_path / "dashboard"
    publish_dashboard(table, str(path))
    publish_dashboard(table.where("period_type = 'A'"), str(path), table.where("period_type = 'A'"))
    # As a refresh leaves the table that stops while replacing it.
    (path / "_SUCCESS").unlink()
    shutil.rmtree(path / "period_type=C")
    left = publish_dashboard(table.where("period_type = 'B'"), str(path), table.where("period_type = 'B'"))
    assert sorted(r["period_type"] for r in left.collect()) == ["A", "B", "C"]


def test_changed_inputs_have_another_state(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    before = input_state(spark, str(tmp_path))
    assert before == input_state(spark, str(tmp_path))
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert before != input_state(spark, str(tmp_path))


def test_ingest_writes_each_line_once(spark, tmp_path):
    values = {"member_card": "if(id % 4 = 0, NULL, 'm')", "member_account": "'a'", "dept_code": "'10'", "sales_qty": "id % 5", "pos_group": "1",
              "trxn_date": "DATE'2025-03-01'", "ticket_id": "id div 2"}
    schema = INPUT_SCHEMAS["receipt_lines"]
    lines = spark.range(40).selectExpr(*[f"cast({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema])
    lines.write.parquet(str(tmp_path / "receipt_lines.parquet"))
    summary = {r["reason"]: (r["lines"], r["tickets"]) for r in jobs.ingest_receipt_lines_validated(spark, str(tmp_path)).collect()}
    assert summary == {"ok": (24, 18), "missing_card": (10, 10), "bad_quantity": (6, 6)}
    base = run_dir(spark, "ingest_receipt_lines_validated", str(tmp_path))
    assert sorted(os.listdir(base)) == ["clean_lines", "quarantined_lines"]
    clean, quarantined = (spark.read.parquet(f"{base}/{table}") for table in ("clean_lines", "quarantined_lines"))
    assert "reason" not in clean.columns and (clean.count(), quarantined.count()) == (24, 16)
