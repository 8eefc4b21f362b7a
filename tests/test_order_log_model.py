"""Order-log jobs against Python's json module over whole tables."""

import json
from collections import Counter

import pytest

from shopflow.operators import order_log as L
from shopflow.sources.order_log import order_log_read
from shopflow.sources.tables import read_table

import python_model as R


def stored(spark, folder):
    files = read_table(spark, folder, "order_log_files")
    rows = []
    for f in files.select("file_name", "content").collect():
        rows.extend(R.stored_orders(f.file_name, f.content))
    return files, rows


@pytest.mark.parametrize("fixture", ["sf001", "odd"])
def test_read_flatten_audit_repeats(spark, request, fixture):
    files, orders = stored(spark, request.getfixturevalue(fixture))
    assert orders

    got = {(r.file_name, r.pos): (tuple(r[c] for c in ("kind", "user", "product", "price", "total_products",
                                                        "total_price", "timestamp")), r.ts)
           for r in order_log_read(files).collect()}
    want = {(f, p): (R.order_row(o), R.parse_timestamp(R.order_row(o)[6])) for f, p, o in orders}
    assert got == want

    lines = Counter()
    for f, p, o in orders:
        kind, user, product, price, _, _, ts_text = R.order_row(o)
        if kind == "single":
            lines[(f, p, 0, kind, user, None, product, price, ts_text)] += 1
        elif isinstance(o["products"], list):
            for i, item in enumerate(o["products"]):
                if isinstance(item, dict):
                    name = item.get("name") if isinstance(item.get("name"), str) else None
                    lines[(f, p, i, kind, user, item.get("id") if R.is_int(item.get("id")) else None, name,
                           item.get("price") if R.is_int(item.get("price")) else None, ts_text)] += 1
    assert Counter(tuple(r) for r in L.order_lines_flatten(files).collect()) == lines

    audit = {}
    for f, p, o in orders:
        if "products" not in o:
            continue
        items = o["products"] if isinstance(o["products"], list) else []
        computed = sum(i.get("price") for i in items if isinstance(i, dict) and R.is_int(i.get("price")))
        stored_total = o.get("total_price") if R.is_int(o.get("total_price")) else None
        if stored_total is None or stored_total != computed:
            audit[(f, p)] = (R.as_text(o.get("user")), stored_total, computed,
                             None if stored_total is None else stored_total - computed)
    assert {(r.file_name, r.pos): (r.user, r.stored_total, r.computed_total, r.difference)
            for r in L.bulk_total_audit(files).collect()} == audit

    groups = Counter(json.dumps(o, sort_keys=True) for _, _, o in orders)
    firsts = {json.dumps(o, sort_keys=True): o for _, _, o in orders}
    repeats = Counter()
    for key, n in groups.items():
        if n >= 2:
            kind, user, _, _, _, _, ts_text = R.order_row(firsts[key])
            repeats[(kind, user, ts_text, n)] += 1
    assert Counter(tuple(r) for r in L.repeated_orders(files).collect()) == repeats
