"""Duplicate partners, partner details over time, and the log of cleaning changes."""

import re

import pytest
from pyspark.sql import functions as F

from shopsmith.operators.corrections import apply_fixes, winning_fixes
from shopsmith.operators.partner_groups import resolve_duplicate_partners
from shopsmith.operators.partner_history import FIELDS
from shopsmith.plans import jobs
from shopsmith.plans.pipeline import clean_partner_info_frame
from shopsmith.plans.shop import Shop
from tests.conftest import data_root


def groups_by_union_find(rows):
    root, holder = {r[0]: r[0] for r in rows}, {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for partner, email, phone in rows:
        email = re.sub(" ", "", email or "").lower()
        digits = re.sub("[^0-9]", "", re.sub(r"^\+84", "0", (phone or "").strip(" ")))
        keys = [("e", email)] if re.fullmatch(r"[^@]*@[^@.]+\.[^@]{2,}", email) else []
        for key in keys + ([("p", digits)] if digits else []):
            a, b = sorted((find(partner), find(holder.setdefault(key, partner))))
            root[b] = a
    masters = {x: find(x) for x in root}
    return {(x, m, list(masters.values()).count(m)) for x, m in masters.items()}


def test_duplicate_partners_match_union_find(spark, small_dir):
    info = Shop(spark, small_dir).info.select("partner_id", "email", "phone_number")
    # Made-up partners: a chain of 30 links, and one phone number that 60 share.
    made = [(f"c{i:02}", f"link{i // 2}@x.test", f"+84 {100 + (i + 1) // 2}") for i in range(30)]
    made += [(f"h{i:02}", None, "0900 000.000") for i in range(60)] + [("n1", "", " "), ("n2", "no-at", None)]
    both = info.union(spark.createDataFrame(made, info.schema))
    got = {tuple(r) for r in resolve_duplicate_partners(both.union(both)).select("partner_id", "master_id", F.col("group_size") / 1).collect()}
    expected = groups_by_union_find([tuple(r) for r in both.collect()])
    assert {(p, m) for p, m, _ in got} == {(p, m) for p, m, _ in expected}
    single = {tuple(r) for r in resolve_duplicate_partners(both).collect()}
    assert single == expected and ("c29", "c00", 30) in single and ("h59", "h00", 60) in single


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_replays_the_log(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    shop = Shop(spark, tables_dir)
    periods = {}
    for r in jobs.partner_info_history(spark, tables_dir).collect():
        periods.setdefault(r.partner_id, []).append(r)
    stored = {r.partner_id: r for r in shop.info.collect()}
    log = {}
    for fix in sorted(shop.fixes.collect(), key=lambda r: (r.fixed_at, r.fix_id)):
        if fix.target_table == "partner_info" and fix.field_name in FIELDS:
            log.setdefault(fix.record_id, {}).setdefault(fix.fixed_at, {})[fix.field_name] = fix.new_value
    assert set(periods) == set(stored)
    for partner, rows in periods.items():
        now = {f: stored[partner][f] for f in FIELDS}
        expected = [(None, now)]
        for at, changes in sorted(log.get(partner, {}).items()):
            if {**now, **changes} != now:
                now = {**now, **changes}
                expected.append((at, now))
        rows.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        assert [(r.valid_from, {f: r[f] for f in FIELDS}) for r in rows] == expected
        assert [r.valid_to for r in rows] == [at for at, _ in expected[1:]] + [None]
    fixed = apply_fixes(shop.info, winning_fixes(shop.fixes), "partner_info").select("partner_id", *FIELDS)
    last = jobs.partner_info_history(spark, tables_dir).where("valid_to is null").select("partner_id", *FIELDS)
    assert last.exceptAll(fixed).isEmpty() and fixed.exceptAll(last).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undoing_the_change_log_restores_the_stored_values(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    shop = Shop(spark, tables_dir)
    fields = ("birthday", "gender", *FIELDS)

    def values(df):
        return {r.partner_id: {f: None if r[f] is None else str(r[f]) for f in fields} for r in df.collect()}

    stored, cleaned = values(shop.info), values(clean_partner_info_frame(shop.info, shop.orders, shop.fixes))
    changes = jobs.cleaning_change_log(spark, tables_dir).collect()
    assert {c.step for c in changes} >= ({1, 2, 3, 4, 5, 6, 7} if folder == "sf0.001" else {1, 2})
    assert len({(c.step, c.partner_id, c.field_name) for c in changes}) == len(changes)
    for change in sorted(changes, key=lambda c: -c.step):
        record = cleaned[change.partner_id]
        assert record[change.field_name] == change.new_value != change.old_value
        record[change.field_name] = change.old_value
    assert cleaned == stored
