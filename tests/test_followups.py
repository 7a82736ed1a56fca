"""What was ignored or kept as it was, by hand-worked cases."""

import json
from decimal import Decimal

from shelfwise.plans import event_jobs
from shelfwise.tables import Tables

from tests.retail_fixtures import T0, base_rows, frames, sale


def test_copies_are_told_from_other_sales_with_the_same_id(spark):
    rows = base_rows()
    rows["store_orders"] = [*rows["store_orders"], (11, "7", 1, Decimal("5.00"), T0), (12, "8", 1, Decimal("0.00"), T0)]
    rows["order_lines"] = [*rows["order_lines"], (21, 2, Decimal("2.50"), 11, 1, T0), (22, 1, Decimal("2.50"), 11, 1, T0)]
    at = "2026-01-01T00:00:00Z"
    log = [sale(7, [(1, 2.499, 1), (2, 2.5, 1)], at), sale(7, [(1, 2.5, 2)], at), sale(8, [], at),
           sale(9, [(1, 1, 1)]), sale(9, [(1, 1, 1)]), sale(9, [(1, 1, 1)], store=2), sale(9, [(99, 1, 1)])]
    t = Tables(spark, frames(spark, rows, event_log=[(i, json.dumps(m)) for i, m in enumerate(log)]))
    assert [tuple(r) for r in event_jobs.ignored_sales(spark, t).collect()] == [
        (0, 7, 11, Decimal("5.00"), True), (1, 7, 11, Decimal("5.00"), False), (2, 8, 12, Decimal("0.00"), True),
        (4, 9, 13, Decimal("1.00"), True), (5, 9, 13, Decimal("1.00"), False)]
