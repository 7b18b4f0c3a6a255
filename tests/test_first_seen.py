"""phone_first_seen against a plain-Python computation over the same edges."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest

from relgraph.operators import calls as C
from relgraph.operators import insights as I
from relgraph.plans import catalog

INTEGER = re.compile(r"^([+-]?[0-9]+)(\.[0-9]*)?\Z")


def read_int(text):
    m = INTEGER.match(text) if text is not None else None
    return int(m.group(1)) if m else None


def read_start(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y/%m/%d"):
        try:
            return int(datetime.strptime(text, fmt).replace(tzinfo=timezone.utc).timestamp())
        except ValueError:
            pass
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}", text):
        return int(datetime.fromisoformat(text).timestamp())
    return None


def brute_first_seen(register_rows, contact_rows, call_rows):
    best = {}

    def see(phone, t, source):
        if phone is None:
            return
        best.setdefault(phone, None)
        if t is not None and (best[phone] is None or (t, source) < best[phone]):
            best[phone] = (t, source)

    for r in register_rows:
        if r.mobile is not None and re.fullmatch(r"1[0-9]{10}", r.mobile):
            see(r.mobile, read_int(r.cre_dt), "registration")
    for r in contact_rows:
        see(r.phone, read_int(r.createtime), "contact")
        see(r.contact_phone, read_int(r.createtime), "contact")
    for r in call_rows:
        t = read_start(r.call_start)
        see(r.people_id, t, "call")
        see(r.other_mobile, t, "call")
    return {p: (v[0], v[1]) if v else (None, None) for p, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_first_seen_matches_plain_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    reg = catalog.register_info(spark, root)
    contact = catalog.edge_contact(spark, root)
    calls = catalog.call_detail(spark, root)
    got = {r.phone: (r.first_seen, r.first_source) for r in I.phone_first_seen(reg, contact, calls).collect()}
    expected = brute_first_seen(reg.collect(), contact.collect(), C.valid_calls(calls).collect())
    assert got == expected
    vertices = {r.phone for r in catalog.vertex_phone(spark, root).collect() if r.phone is not None}
    assert set(got) == vertices
