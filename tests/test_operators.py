"""Operators checked against brute-force versions and their stated error bounds."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np


def test_heartbeats_match_brute_force(spark, sf01):
    import json
    from collections import Counter, defaultdict

    import pandas as pd

    from wattline.plans.records import meter_heartbeats
    from wattline.sources import tables
    got = {r.meter_id: r for r in meter_heartbeats(spark, sf01).collect()}
    rows = tables.meter_records(spark, sf01).where("topic = 'meter_status'").toPandas()
    by_meter = defaultdict(list)
    for _, r in rows.iterrows():
        body = json.loads(bytes(r["value"]).decode("utf-8"))
        by_meter[str(body["meter_id"])].append((pd.Timestamp(body["ts"]), r["broker_time"], body["status"],
                                                body["uptime_s"]))
    assert set(got) == set(by_meter)
    for meter, beats in by_meter.items():
        r = got[meter]
        assert r.n_heartbeats == len(beats) and r.max_uptime_s == max(b[3] for b in beats)
        assert dict(r.status_counts) == dict(Counter(b[2] for b in beats))
        assert r.last_status == max(beats, key=lambda b: (b[0], b[1]))[2]
        times = sorted({b[0] for b in beats})
        high = {t: max(b[3] for b in beats if b[0] == t) for t in times}
        low = {t: min(b[3] for b in beats if b[0] == t) for t in times}
        assert r.uptime_resets == sum(1 for a, b in zip(times, times[1:]) if low[b] < high[a])
