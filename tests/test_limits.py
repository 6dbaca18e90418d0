"""Compare limit breaches and alerts with a brute-force reference, with and without account skew."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate

import pytest

from tallyroad.operators.usage import limits
from tests.support import to_multiset, get_physical_plan, table


@pytest.mark.parametrize("shared_card_rows", [0, 600])
def test_breaches_and_alerts_match_brute_force(large_spark, shared_card_rows):
    rng = random.Random(6)
    codes = [f"E{number % 40}" for number in range(1200)] + [
        "shared"
    ] * shared_card_rows
    purchases = [
        (code, datetime(2021, 5, 1, 9, rng.randrange(60)), rng.randint(-9, 12))
        for code in codes
    ]
    balance_deltas = defaultdict(Counter)
    for code, timestamp, amount in purchases:
        balance_deltas[code][timestamp] += amount

    expected_breaches, expected_alerts = [], []
    for code, deltas_by_timestamp in balance_deltas.items():
        timestamps, amounts = zip(*sorted(deltas_by_timestamp.items()))
        balances = list(accumulate(amounts))
        for level in (80, 100):
            if first_crossing := next(
                (entry for entry in zip(timestamps, balances) if entry[1] > level / 2),
                None,
            ):
                expected_alerts.append((code, "2021-05", level, *first_crossing))
        if first_crossing:
            expected_breaches.append(
                (code, "2021-05", *first_crossing, max(balances), balances[-1])
            )

    usage_df = table(
        large_spark,
        "usage_history",
        [(code, None, str(ts), amount, 1) for code, ts, amount in purchases],
    )
    breaches_df = limits.find_limit_breaches(usage_df, limit=50)
    assert ("_slice" in get_physical_plan(breaches_df)) == bool(shared_card_rows)
    assert to_multiset(breaches_df) == to_multiset(expected_breaches)
    assert to_multiset(
        limits.generate_limit_alerts(
            limits.build_account_entries(usage_df, "used_at"), limit=50
        )
    ) == to_multiset(expected_alerts)
