"""Test that data that scales with the input is never broadcast via the driver, regardless of Spark's size estimates."""

import re
from itertools import takewhile

import pytest

from tallyroad.models import recommendations
from tallyroad.operators.address import repair
from tallyroad.operators.joins import lookup_join
from tallyroad.plans.address_repair import address_repair_run
from tallyroad.sources.store import Store
from tests.support import to_multiset, get_physical_plan, table


def get_broadcast_subplans(df):
    """Yield the physical plan subtree under each BroadcastExchange."""
    lines = get_physical_plan(df).splitlines()
    for index, line in enumerate(lines):
        if (depth := line.find("BroadcastExchange")) >= 0:
            yield "\n".join(
                takewhile(re.compile(rf"\W{{{depth + 1}}}").match, lines[index + 1 :])
            )


@pytest.fixture
def watched(spark, monkeypatch):
    """Return a new session and a list that records the broadcast subplans of its writes."""
    session = spark.newSession()
    broadcast_plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write(df):
        if df.sparkSession is session:
            broadcast_plans.extend(get_broadcast_subplans(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write))
    return session, broadcast_plans


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("size", [1000, 2_000_000])
def test_exploded_rows_are_not_broadcast_on_either_join_side(spark, size, how):
    exploded_df = spark.range(2).selectExpr("explode(sequence(id, 99)) AS key")
    plain_df = spark.range(size).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    for fact_df, dim_df in ((exploded_df, plain_df), (plain_df, exploded_df)):
        joined_df = lookup_join(fact_df, dim_df, ["key"], how)
        assert not [
            plan for plan in get_broadcast_subplans(joined_df) if "explode" in plan
        ]
        assert joined_df.count() == fact_df.join(dim_df, "key", how).count()


def test_recommendations_do_not_broadcast_employee_rows(watched, tmp_path):
    session, broadcast_plans = watched
    store = Store(session, str(tmp_path / "store"))
    # One employee has purchased all but the last of 30 items, so the full ranking is needed.
    purchases = [*(("keen", goods_id) for goods_id in range(29)), ("new", 29)]
    recommendations.generate_recommendations(
        session.createDataFrame(purchases, "employee_cd string, goods_id long"),
        store,
        2,
        2,
    )
    assert broadcast_plans
    assert not [plan for plan in broadcast_plans if "employee_cd" in plan]
    assert to_multiset(store.read(recommendations.RECOMMENDATIONS)) == to_multiset(
        [("keen", 1, 29), ("new", 1, 0), ("new", 2, 1)]
    )


def test_clustering_does_not_broadcast_spellings_or_patterns(watched):
    session, broadcast_plans = watched
    # Synthetic roads: 200 singletons with distinct digits, plus an official name with a chain of two typos.
    singletons = [f"한빛로{number}길" for number in range(200)]
    typo_chain = ["가람로", "가림로", "가림대로"]
    addresses_df = session.createDataFrame(
        [("경기도", f"{road} 1") for road in singletons + typo_chain],
        ["province", "road_part"],
    )
    clusters_df = repair.cluster_road_spellings(
        addresses_df,
        table(session, "gazetteer", [{"province": "경기도", "road": "가람로"}]),
    )
    assert not [
        plan
        for plan in [*broadcast_plans, *get_broadcast_subplans(clusters_df)]
        if re.search("explode|node|usual_road", plan)
    ]
    expected = [
        *((road, road, 1) for road in singletons),
        *((road, "가람로", 3) for road in typo_chain),
    ]
    assert to_multiset(clusters_df, "road", "usual_road", "spellings") == to_multiset(
        expected
    )


def test_address_repair_does_not_broadcast_addresses_or_buildings(watched, odd_dir):
    session, broadcast_plans = watched
    assert address_repair_run(session, odd_dir).count()
    assert broadcast_plans
    assert not [
        plan
        for plan in broadcast_plans
        if re.search("(address_id|lookup_key|building_code|number)#", plan)
    ]
