"""Listing rules given as data, and the history of SEO issues over stored reports."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from feedcraft.operators.issue_history import issue_spells
from feedcraft.operators.listing_rules import Rule, broken_rules, products_per_rule
from feedcraft.sources.report_files import report_issues, seo_runs


def test_rules_do_not_depend_on_each_other(spark):
    listings = spark.createDataFrame([(1, "abc"), (2, None), (3, "")], "product_id bigint, name string")
    rules = [Rule("named", "info", "name != ''"), Rule("never", "error", "product_id > 9"), Rule("odd", "info", "product_id % 2 = 1")]
    rows = sorted(map(tuple, broken_rules(listings, rules).collect()))
    assert rows == [(1, "named", "info"), (1, "odd", "info"), (3, "odd", "info")]
    assert sorted(map(tuple, broken_rules(listings, rules[::-1]).collect())) == rows
    assert sorted(map(tuple, products_per_rule(listings, rules).collect())) == [("named", "info", 1), ("never", "error", 0), ("odd", "info", 2)]
    assert broken_rules(listings, []).count() == 0
    with pytest.raises(ValueError, match="same code"):
        broken_rules(listings, rules + rules[:1])


def by_hand(reports):
    """Site by site and run by run."""
    runs = {}
    for path, body in sorted(reports):
        try:
            r = json.loads(body or "")
        except ValueError:
            continue
        if not r.get("timestamp") or not r.get("site_url"):
            continue
        listed = [(p["url"], i) for p in r.get("pages") or [] for i in p.get("issues") or []]
        listed += [(name, i) for name, g in (r.get("global_checks") or {}).items() for i in (g or {}).get("issues") or []]
        when = dt.datetime.fromisoformat(r["timestamp"]).replace(tzinfo=None)
        runs.setdefault(r["site_url"], {})[when] = {(s, i["severity"], re.sub("[0-9]+", "#", i["msg"])) for s, i in listed}
    spells = []
    for site, found in runs.items():
        times = sorted(found)
        for issue in set().union(*found.values()):
            k = 0
            while k < len(times):
                n = k
                while n < len(times) and issue in found[times[n]]:
                    n += 1
                if n > k:
                    spells.append((site, *issue, times[k], times[n - 1], n - k, times[n] if n < len(times) else None))
                k = n + 1
    return sorted(spells, key=repr)


def test_an_issue_that_returns_starts_a_new_spell(spark):
    # Made-up reports: the issue shows in runs 1, 2 and 4; run 3 is clean, and run 2 is stored twice.
    def report(day, *texts):
        return json.dumps({"timestamp": f"2026-01-0{day}T00:00:00", "site_url": "s", "pages": [{"url": "u", "issues": [{"severity": "e", "msg": t} for t in texts]}]})

    rows = [("4", report(4, "9 scripts")), ("2b", report(2, "3 scripts", "5 scripts")), ("1", report(1, "3 scripts")), ("2a", report(2, "gone")), ("3", report(3)), ("x", None), ("y", "{")]
    files = spark.createDataFrame(rows, "path string, body string")
    got = sorted(map(tuple, issue_spells(seo_runs(files), report_issues(files)).collect()))
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    assert got == [("s", "u", "e", "# scripts", day[0], day[1], 2, day[2]), ("s", "u", "e", "# scripts", day[3], day[3], 1, None)]
    assert issue_spells(seo_runs(files.where(F.lit(False))), report_issues(files)).count() == 0
