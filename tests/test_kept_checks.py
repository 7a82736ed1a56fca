"""Counts kept per file must add up to a full check."""

import json
from decimal import Decimal

from shelfwise.plans import kept_checks
from shelfwise.plans.event_jobs import apply_event_log
from shelfwise.plans.order_deletion import delete_orders_cascade
from shelfwise.plans.quality import check_constraints
from shelfwise.sources.stored import plain_path
from shelfwise.tables import Tables

from tests.retail_fixtures import T0, base_rows, frames, sale


def test_only_new_files_are_checked(spark, tmp_path, monkeypatch):
    source, db, checks = (f"{tmp_path}/{name}" for name in ("source", "db 1+", "checks"))
    rows = base_rows()
    rows["order_lines"] += [(21, None, Decimal("-1.00"), 10, -2, T0), (22, 9, None, 999, 1, T0)]
    rows["stores"].append((3, "S03-far-too-long", None, "Nord"))
    rows["colours"] = []
    for name, df in frames(spark, rows).items():
        df.coalesce(1).write.parquet(f"{source}/{name}.parquet")
    read = []
    counted = kept_checks.file_violations
    monkeypatch.setattr(kept_checks, "file_violations", lambda spark, table, files: read.extend(files) or counted(spark, table, files))

    def check():
        read.clear()
        after = Tables(spark, db)
        found = kept_checks.check_new_files(spark, db, checks).collect()
        assert found == check_constraints(spark, after).collect()
        return {r.rule: r.violations for r in found}, set(map(plain_path, read))

    apply_event_log(spark, source, db)
    first, files = check()
    assert first["order_lines.quantity.ge_0"] == first["stores.store_code.max_len"] == first["order_lines.order_id.fk"] == 1
    assert any("order_lines" in f for f in files) and any("colours" in f for f in files)
    assert check() == (first, set())

    log = spark.createDataFrame([(99, json.dumps(sale(7, [(1, 5, 1)])))], "seq bigint, value string")
    apply_event_log(spark, Tables(spark, db).with_tables(event_log=log), db)
    _, files = check()
    assert files and not any(f.startswith(source) for f in files)

    # A removed row takes its breaches along, with its file.
    delete_orders_cascade(spark, db, spark.createDataFrame([(10,)], "order_id bigint"), db)
    last, files = check()
    assert last["order_lines.quantity.ge_0"] == 0 and last["order_lines.item_price.not_null"] == 1
    assert all("order" in f for f in files)
