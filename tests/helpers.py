"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from tillsight.schema import POS_LINE_SCHEMA

BASE = dt.datetime(2024, 4, 1)


def at(hhmm: str, day: int = 0, base: dt.datetime = BASE) -> dt.datetime:
    h, m = hhmm.split(":")[:2]
    s = int(hhmm.split(":")[2]) if hhmm.count(":") == 2 else 0
    return base + dt.timedelta(days=day, hours=int(h), minutes=int(m), seconds=s)


def lines(spark, rows: list[dict]):
    """Sale lines from dicts; absent columns are null, ``source_file`` and ``ingested_at`` are filled."""
    filled = []
    for r in rows:
        r = dict(r)
        r.setdefault("source_file", "till-1.csv")
        r.setdefault("ingested_at", (r.get("ts") or BASE) + dt.timedelta(minutes=5))
        filled.append(tuple(r.get(f.name) for f in POS_LINE_SCHEMA.fields))
    return spark.createDataFrame(filled, POS_LINE_SCHEMA)
