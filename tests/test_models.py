"""Test that models beat their baselines on held-out data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from tallyroad.models import (
    abuse,
    address_tagger,
    forecast,
    recommendations,
    usage_clusters,
)
from tallyroad.models.quality import load_model_metrics
from tallyroad.models.risk import RiskModel
from tallyroad.operators.address.typed import union_raw_addresses
from tallyroad.operators.orders.ledger import Orders
from tallyroad.plans import models
from tallyroad.plans.address_replies import LATEST_RESPONSES_SQL
from tallyroad.plans.address_text import ELIGIBLE_ADDRESSES_SQL
from tallyroad.plans.gazetteer import DELIVERY_COLUMN_CONFLICTS_SQL
from tallyroad.plans.ledger import EMPLOYEE_ORDERS_SQL, LIVE_LINES_SQL
from tallyroad.plans.rollup import DATED_USAGE_SQL
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store
from tests import odd_tables
from tests.support import to_multiset, run_sql, table, write_tables


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd_dir):
    """Return a data directory and whether its tables contain a learnable signal."""
    return (
        (odd_dir, False)
        if request.param == "odd"
        else (request.getfixturevalue("sample_dir"), True)
    )


def compute_roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (
        (ranks[list(labels)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_claim_risk(spark, tables):
    data_dir, has_signal = tables
    _, expected = run_sql(
        data_dir,
        """SELECT line_id, EXISTS (
               SELECT 1 FROM claim_line c
               WHERE c.order_id = l.order_id AND c.line_id = l.line_id AND claimed_at <= used_at + INTERVAL 30 DAYS)
           FROM order_line l JOIN order_header USING (order_id)
           WHERE used_at >= '2021-02-01' AND used_at < '2021-06-01'""",
    )
    line_ids, labels, risks = zip(*models.claim_risk_model(spark, data_dir).collect())
    assert to_multiset(zip(line_ids, labels)) == to_multiset(expected)
    assert all(0 <= risk <= 1 for risk in risks)
    if has_signal:
        assert compute_roc_auc(labels, risks) > 0.65
        assert sum(risks) == pytest.approx(sum(labels), rel=0.25)


def test_claim_risk_ignores_cancellations_and_future_claims(spark, odd_dir, tmp_path):
    masked_tables = {
        **odd_tables.TABLES,
        "order_line": [
            (*line[:6], None, line[7]) for line in odd_tables.TABLES["order_line"]
        ],
        "claim_line": [
            claim
            for claim in odd_tables.TABLES["claim_line"]
            if claim[-1] < "2021-02-01"
        ],
    }
    original_risks, masked_risks = (
        dict(
            models.claim_risk_model(spark, data_dir).select("line_id", "risk").collect()
        )
        for data_dir in (odd_dir, write_tables(tmp_path, masked_tables))
    )
    assert original_risks == pytest.approx(masked_risks)


def test_risk_model_does_not_overfit_noise_feature(spark, store):
    model = RiskModel("noise", ("id",), "label", "id", ("trait",), (), prior_rows=0.5)
    df = spark.range(4000).selectExpr(
        "id", "xxhash64(id) > 0 AS label", "array(CAST(id % 1000 AS STRING)) AS trait"
    )
    with pytest.raises(LookupError):
        model.score(df, store)
    model.fit(df.where("id < 2000"), store)
    risks = [
        row.risk
        for row in model.validate(
            df.where("id >= 2000"), Store(spark, store.root)
        ).collect()
    ]
    assert 0.35 < min(risks) <= max(risks) < 0.65
    assert load_model_metrics(store, "noise")["auc"] == pytest.approx(0.5, abs=0.05)


def test_address_miss(spark, tables):
    data_dir, has_signal = tables
    _, expected = run_sql(
        data_dir,
        f"""SELECT source, customer_id, row_id, outcome <> 'matched', addr
            FROM ({ELIGIBLE_ADDRESSES_SQL}) JOIN ({LATEST_RESPONSES_SQL}) USING (lookup_key)
            WHERE outcome <> 'error' AND saved_at >= '2021-01-01'""",
    )
    rows = models.address_miss_model(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        row[:4] for row in expected
    )
    address_by_key = {row[:3]: row[4] for row in expected}
    assert len({(address_by_key[row[:3]], row.risk) for row in rows}) == len(
        set(address_by_key.values())
    )
    if has_signal:
        assert (
            compute_roc_auc([row.missed for row in rows], [row.risk for row in rows])
            > 0.95
        )


def test_address_matcher(spark, tables):
    data_dir, has_signal = tables
    _, expected = run_sql(
        data_dir,
        f"""SELECT customer_id, seq, street_code, addr
            FROM ({DELIVERY_COLUMN_CONFLICTS_SQL}) JOIN delivery_address USING (customer_id, seq)
            WHERE kind = 'blocked_match' AND saved_at >= '2021-01-01'""",
    )
    rows = models.learned_address_matcher(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        row[:3] for row in expected
    )
    assert all(
        0 < row.confidence <= 1 if row.predicted_code else row.confidence == 0
        for row in rows
    )
    address_by_key = {row[:2]: row[3] for row in expected}
    assert len({(address_by_key[row[:2]], *row[3:]) for row in rows}) == len(
        set(address_by_key.values())
    )
    if has_signal:
        assert sum(row.predicted_code == row.true_code for row in rows) > 0.6 * len(
            rows
        )


def test_tagger_parses_addresses_missing_from_gazetteer(spark, store, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    tokenized_df = address_tagger.split_words(
        union_raw_addresses(inputs.address_book, inputs.delivery_address)
    )
    labelled_df = address_tagger.label_by_gazetteer(tokenized_df, inputs.gazetteer)
    address_tagger.fit_tagger(labelled_df.where("source <> 'book'"), store)
    address_tagger.validate_tagger(labelled_df.where("source = 'book'"), store)
    assert load_model_metrics(store, address_tagger.MODEL_NAME)["accuracy"] > 0.99

    # The sample tables have no address in 충북, so its official name cannot have been learned.
    cases = {
        "서울시 새구 새로 31길12 - 3": (
            "서울시",
            "새구",
            "새로31길",
            "12-3",
            None,
            None,
            "서울특별시",
        ),
        "새말군 없는로9 1동 7호 (없는동)": (
            None,
            "새말군",
            "없는로",
            "9",
            "1동 7호",
            "(없는동)",
            None,
        ),
        "충남 새말시 없는동 45-1 202호": (
            "충남",
            "새말시",
            "없는동",
            "45-1",
            "202호",
            None,
            "충청남도",
        ),
        "충북 새말시 없는동 45-1 202호": (
            "충북",
            "새말시",
            "없는동",
            "45-1",
            "202호",
            None,
            None,
        ),
        "": (None,) * 7,
    }
    unseen_df = union_raw_addresses(
        table(spark, "address_book", enumerate(cases)),
        table(spark, "delivery_address", []),
    )
    tagged_df = address_tagger.tag_parts(address_tagger.split_words(unseen_df), store)
    assert to_multiset(
        tagged_df, *address_tagger.ADDRESS_PARTS, "official_province"
    ) == to_multiset(cases.values())


def test_tagger_preserves_all_tokens_in_edge_case_addresses(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    tokenized_df = address_tagger.split_words(
        union_raw_addresses(inputs.address_book, inputs.delivery_address)
    )
    expected = {
        (row.source, row.customer_id, row.row_id): Counter(filter(None, row.words))
        for row in tokenized_df.collect()
    }
    rows = models.address_part_tagger(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    assert {
        row[:3]: Counter(" ".join(filter(None, row[3:9])).split()) for row in rows
    } == expected


def test_tagger_accuracy_on_held_out_manual_labels(spark, sample_dir):
    parts = [*address_tagger.ADDRESS_PARTS, "official_province"]
    count_exprs = ", ".join(f"count({part})" for part in parts)
    _, (label_counts,) = run_sql(
        sample_dir, f"SELECT {count_exprs} FROM address_label WHERE addr IS NOT NULL"
    )
    rows = models.address_tagger_accuracy(spark, sample_dir).collect()
    assert {row.part: row.texts for row in rows} == dict(zip(parts, label_counts))
    assert {row.part: row.accuracy for row in rows if row.accuracy < 0.85} == {}


def test_usage_forecast(spark, tables):
    data_dir, has_signal = tables
    _, expected = run_sql(
        data_dir,
        f"""SELECT employee_cd, coalesce(sum(amount) FILTER (use_month = '2021-05' AND loaded_at < '2021-06-01'), 0),
                   coalesce(sum(amount) FILTER (use_month = '2021-06'), 0)
            FROM ({DATED_USAGE_SQL}) WHERE employee_cd IS NOT NULL AND amount IS NOT NULL
            GROUP BY ALL HAVING bool_or(greatest(used_at, loaded_at) < '2021-06-01')""",
    )
    rows = models.usage_forecast(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert error < (
        0.85 * sum(float(abs(row.previous - row.actual)) for row in rows)
        if has_signal
        else float("inf")
    )


def test_forecast_ignores_data_unavailable_at_cutoff(spark, store, odd_dir):
    usage_df = Inputs(spark, odd_dir).usage_history
    pre_cutoff_df = usage_df.where(
        "used_at < '2021-06-01' AND loaded_at < '2021-06-01'"
    )
    actual_df, expected_df = (
        forecast.forecast_month(df, "2021-06", store)
        for df in (usage_df, pre_cutoff_df)
    )
    assert to_multiset(actual_df, "employee_cd", "forecast") == to_multiset(
        expected_df, "employee_cd", "forecast"
    )
    assert set(load_model_metrics(store, forecast.NAME)) == {
        "mean_error",
        "mean_error_of_repeating",
    }


def test_usage_clusters(spark, store, tables):
    data_dir, has_signal = tables
    _, usage_rows = run_sql(
        data_dir,
        "SELECT employee_cd, channel FROM usage_history JOIN employee USING (employee_cd) WHERE channel IS NOT NULL",
    )
    counts = pd.crosstab(*map(pd.Series, zip(*usage_rows)))
    shares = counts.div(counts.sum(axis=1), axis=0)

    inputs = Inputs(spark, data_dir)
    usage_clusters.cluster_employees(inputs.usage_history, inputs.employee, store)
    members = store.read(usage_clusters.CLUSTER_MEMBERS).collect()
    assert to_multiset(row[:2] for row in members) == to_multiset(
        counts.sum(axis=1).items()
    )
    clusters = shares.groupby({row.employee_cd: row.cluster_id for row in members})
    means = {
        row[:2]: row.mean_share
        for row in store.read(usage_clusters.CLUSTER_PROFILES).collect()
    }
    assert means == pytest.approx(
        {key: share for key, share in clusters.mean().stack().items() if share}
    )
    if has_signal:
        assert set(clusters.groups) == set(range(5))
        cluster_residuals = shares - clusters.transform("mean")
        global_residuals = shares - shares.mean()
        assert (cluster_residuals**2).values.sum() < 0.6 * (
            global_residuals**2
        ).values.sum()


def test_recommendations(spark, tables):
    data_dir, has_signal = tables
    _, purchases = run_sql(
        data_dir,
        f"""SELECT DISTINCT used_at < '2021-03-01', employee_cd, goods_id
            FROM ({LIVE_LINES_SQL}) JOIN ({EMPLOYEE_ORDERS_SQL}) USING (order_id)
            WHERE goods_id IS NOT NULL AND used_at IS NOT NULL""",
    )
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(list)
    for is_train, employee, item in purchases:
        (train_items if is_train else test_items)[employee].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    for employee, rank, item in sorted(
        models.goods_recommendations(spark, data_dir).collect()
    ):
        recommended[employee].append(item)
        assert rank == len(recommended[employee])

    assert recommended.keys() <= train_items.keys()
    hits = bestseller_hits = 0
    for employee, items in train_items.items():
        candidates = [item for item in bestsellers if item not in items]
        assert (
            len(recommended[employee])
            == len(set(recommended[employee]) & set(candidates))
            == min(10, len(candidates))
        )
        hits += len(test_items[employee] & set(recommended[employee]))
        bestseller_hits += len(test_items[employee] & set(candidates[:10]))
    if has_signal:
        assert hits > 1.5 * bestseller_hits


def test_recommendations_capture_long_tail_preferences(spark, store):
    # Each of the 40 employees bought all 1,100 bestsellers and nine of the ten items specific to their group.
    popular_df = spark.range(40 * 1100).selectExpr(
        "id % 40 AS employee", "id div 40 AS goods_id"
    )
    long_tail_df = spark.range(400).where("id % 10 <> id div 40")
    long_tail_df = long_tail_df.selectExpr(
        "id % 40", "2000 + id % 40 div 10 * 10 + id div 40"
    )
    recommendations.generate_recommendations(
        popular_df.union(long_tail_df).selectExpr(
            "string(employee) AS employee_cd", "goods_id"
        ),
        store,
        1,
        4,
    )
    recommended = store.read(recommendations.RECOMMENDATIONS).collect()
    assert sum(row.goods_id == 2000 + int(row.employee_cd) for row in recommended) >= 30


def test_clustering_separates_groups_that_differ_only_in_rare_channels(spark, store):
    common_usage = [
        (f"crowd{n}", f"big{channel}") for n in range(3) for channel in range(600)
    ]
    rare_usage = [(f"{channel}{n}", channel) for channel in "abcd" for n in range(2)]
    employee_df = table(
        spark, "employee", {(code, "L1") for code, _ in common_usage + rare_usage}
    )
    usage_clusters.cluster_employees(
        table(spark, "usage_history", common_usage + rare_usage), employee_df, store
    )
    assignments = {
        (row.employee_cd[:-1], row.cluster_id)
        for row in store.read(usage_clusters.CLUSTER_MEMBERS).collect()
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 5


def test_forecast_trains_on_full_history(spark, store):
    # The only training example where usage in the second month falls to 60% of the first is three years old.
    history = [
        ("old", "2018-01-05", 1000),
        ("old", "2018-02-05", 600),
        ("new", "2021-05-05", 5000),
    ]
    usage_df = table(
        spark,
        "usage_history",
        [(code, "web", day, amount, 1, day) for code, day, amount in history],
    )
    forecasts = dict(
        forecast.forecast_month(usage_df, "2021-06", store)
        .select("employee_cd", "forecast")
        .collect()
    )
    assert forecasts == pytest.approx({"old": 0, "new": 3000})


def test_synthetic_abuse_cases_rank_highest(spark):
    codes = [f"E{number}" for number in range(60)]
    normal_usage = [
        (code, "web", f"2021-05-0{day} 12:00", 1000 + 10 * n, 1)
        for n, code in enumerate(codes)
        for day in "123"
    ]
    night_usage = [
        ("E1", "web", f"2020-{month:02d}-05 03:00", 1000, 1) for month in range(1, 13)
    ]
    orders = Orders(
        table(spark, "order_header", [(1, "A", "E2", "2021-05-01")]),
        table(spark, "order_line", [(1, 1, 1, 500, "tofu", 80, 0, 90)]),
        table(spark, "line_discount", []),
        table(spark, "claim_line", []),
    )
    employee_df = table(spark, "employee", [(code, "L1") for code in [*codes, "idle"]])
    signals_df = abuse.compute_abuse_signals(
        table(spark, "usage_history", normal_usage + night_usage), orders, employee_df
    )
    ranking = [
        (row.employee_cd, row.main_signal)
        for row in abuse.compute_abuse_scores(signals_df).orderBy("place").collect()
    ]
    assert ranking[:2] == [("E2", "peak_qty"), ("E1", "night_share")]
    assert ranking[-1] == ("idle", None)


def test_edge_case_employees_get_unique_ranks_ordered_by_score(spark, odd_dir):
    rows = models.discount_abuse_scores(spark, odd_dir).orderBy("place").collect()
    assert [row.place for row in rows] == list(
        range(1, len(odd_tables.TABLES["employee"]) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.score, row.employee_cd))
