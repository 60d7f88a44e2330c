"""Keying sessions against a plain scan, and spending shifts planted in made-up ledgers."""

from __future__ import annotations

import datetime as dt
import random

from ledgerscope.operators.keying import keying_sessions
from ledgerscope.operators.spend_shifts import vendor_spend_shifts

START = dt.datetime(2024, 3, 1, 22, 0)


def _sessions(rows: list[tuple], idle: dt.timedelta, least: int) -> set[tuple]:
    by_user: dict[str, list] = {}
    for user, at in rows:
        if user and user.strip() and at:
            by_user.setdefault(user.strip().upper(), []).append(at)
    out = set()
    for user, times in by_user.items():
        held: list = []
        for at in [*sorted(times), None]:
            if held and (at is None or at - held[-1] > idle):
                if len(held) >= least:
                    out.add((user, held[0], held[-1], len(held)))
                held = []
            held.append(at)
    return out


def test_sessions_match_a_plain_scan(spark):
    rng = random.Random(4)
    rows = [(rng.choice(("CLK001", " clk001", "CLK002")), START + dt.timedelta(seconds=rng.randint(0, 6 * 86400))) for _ in range(900)]
    # Just at and just above the longest break, over midnight, and a night without any break.
    rows += [("A", START + dt.timedelta(minutes=30 * k)) for k in range(8)]
    rows += [("B", START + dt.timedelta(minutes=30 * k, seconds=k)) for k in range(8)]
    rows += [("C", START + dt.timedelta(minutes=k)) for k in range(3000)]
    rows += [("D", START)] * 5 + [(None, START), ("  ", START), ("E", None)]
    entries = spark.createDataFrame(rows, "raised_by string, raised_at timestamp_ntz").repartition(4)
    for idle, least in ((30, 3), (5, 1)):
        got = keying_sessions(entries, idle, least).collect()
        expected = _sessions(rows, dt.timedelta(minutes=idle), least)
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert keying_sessions(entries.limit(0)).count() == 0


def _ledger(spark, spend: dict[str, list]):
    """One posting a month for each vendor; None is a month without one."""
    rows = [
        (vendor, dt.datetime(2023 + k // 12, k % 12 + 1, 9), str(amount), dt.datetime(2024, 12, 31))
        for vendor, amounts in spend.items()
        for k, amount in enumerate(amounts)
        if amount is not None
    ]
    rows += [(None, dt.datetime(2023, 1, 1), "5", dt.datetime(2024, 12, 31)), ("UP", dt.datetime(2025, 6, 1), "9e6", dt.datetime(2024, 12, 31))]
    return spark.createDataFrame(rows, "vendor_id string, txn_date timestamp_ntz, amount string, exported_at timestamp_ntz").selectExpr(
        "vendor_id", "txn_date", "cast(amount as decimal(18,2)) as amount", "exported_at"
    )


def test_planted_shifts_are_found_and_steady_vendors_are_not(spark):
    rng = random.Random(6)
    noise = [rng.randint(-40, 40) for _ in range(24)]
    ledger = _ledger(spark, {
        "UP": [500 + x if k < 10 else 900 + x for k, x in enumerate(noise)],
        "STOPPED": [500 + x if k < 13 else None for k, x in enumerate(noise)],
        "STEADY": [500 + x for x in noise],
        "SAME": [500] * 24,
        "ONE OUTSIZED": [500 + x if k != 15 else 1_000_000 for k, x in enumerate(noise)],
        "NEW": [None] * 23 + [700],
    })
    vendors = spark.createDataFrame([("UP", "Upward Ltd")], "vendor_id string, vendor_name string")
    got = {r.vendor_id: r for r in vendor_spend_shifts(ledger, vendors).collect()}
    assert set(got) == {"UP", "STOPPED"}
    up, stopped = got["UP"], got["STOPPED"]
    assert (up.vendor_name, up.month, up.months_before, up.months_after) == ("Upward Ltd", "2023-11", 10, 14)
    assert 460 <= up.spend_before <= 540 and 860 <= up.spend_after <= 940
    assert (stopped.month, stopped.spend_after) == ("2024-02", 0)
    assert vendor_spend_shifts(ledger.limit(0), vendors).count() == 0
