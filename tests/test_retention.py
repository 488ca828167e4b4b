"""Retention by month of first event, against a count customer by customer."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from churnlens.plans import jobs


def test_retention_matches_a_count_by_customer(spark, odd_dir):
    first = {}
    for row in jobs.events(spark, odd_dir).where("customer_id is not null").collect():
        if row.event_id not in first or row.received_at < first[row.event_id].received_at:
            first[row.event_id] = row
    month = lambda row: row.event_time.year * 12 + row.event_time.month - 1
    by_customer = defaultdict(list)
    for row in first.values():
        by_customer[row.customer_id].append(row)
    end = max(map(month, first.values()))
    size, active = defaultdict(int), defaultdict(int)
    for rows in by_customer.values():
        start = min(map(month, rows))
        size[start] += 1
        known = [r for r in rows if r.event_type == "status_change" and r.customer_status in ("Churned", "Stayed", "Joined")]
        for now in range(start, end + 1):
            last = max((r for r in known if month(r) <= now), key=lambda r: (r.event_time, r.event_id), default=None)
            active[start, now - start] += last is None or last.customer_status != "Churned"
    rate = lambda a, n: (Decimal(100 * a) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
    want = {(c, m, size[c], a, rate(a, size[c])) for (c, m), a in active.items()}
    got = jobs.retention_by_event_cohort(spark, odd_dir).collect()
    assert {(r[0].year * 12 + r[0].month - 1, *r[1:]) for r in got} == want and len(got) == len(want)
