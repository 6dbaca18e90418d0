"""Small input datasets for each report, with expected results calculated manually from the business rules.

The inputs cover ties, nulls and boundary values. Expected dates and timestamps are written as strings.
"""

from decimal import Decimal

from tallyroad.operators.orders.ledger import STAFF_DISCOUNT
from tests.support import SIMPLE_SETUP, candidate, make_reply_body, make_setup_rows

EXAMPLES: dict[str, tuple[dict[str, list], list[tuple]]] = {}

MAY, SEOUL = "2021-05", "서울특별시"
EMPLOYEES = [("E1", "L1"), ("E2", "L1"), ("E3", "L9"), ("E4", None)]


def register_example(name: str, expected: list[tuple], **tables: list) -> None:
    EXAMPLES[name] = {
        "employee": EMPLOYEES,
        "discount_setup": SETUP,
        **tables,
    }, expected


def make_channel_mappings(*rows):
    return make_setup_rows(
        channel_brand_map=[
            dict(zip(("channel", "brand_id", "direction"), row)) for row in rows
        ]
    )


# "app" maps to the discount group twice, "tv" maps to a brand that no group covers, and "shop" has no valid mapping.
SETUP = SIMPLE_SETUP + make_channel_mappings(
    ("app", 1, "N"), ("app", 1, "N"), ("tv", 2, "N"), ("shop", 1, "n")
)


def use(amount, employee="E1", channel="web", at="2021-05-02", loaded="2021-05-02"):
    return employee, channel, at, amount, 1, loaded


def make_order_line(
    line_id, paid_amount=90, order_id=1, goods=500, ordered=1, cancelled=None
):
    return line_id, order_id, 1, goods, "tofu", ordered, cancelled, paid_amount


def discount(line_id, amount=10, order_id=1, brand=1, kind=STAFF_DISCOUNT):
    return line_id, order_id, kind, brand, 11, amount


def text(number, rest="", road="가람로"):
    return f"서울 중구 {road} {number}{rest}"


def key(number, road="가람로"):
    return f"{SEOUL} {road} {number}"


def book(*addresses):
    return [(n, addr, "Y", "2021-01-01") for n, addr in enumerate(addresses, start=1)]


def delivery(customer, seq, addr, street=None, saved="2021-01-01"):
    return customer, seq, "0001", addr, street, saved


def make_building(
    code,
    main_number,
    zip_code="04500",
    rank=1,
    district="중구",
    road="가람로",
    sub="0",
    province=SEOUL,
):
    return (
        code,
        province,
        district,
        road,
        str(main_number),
        sub,
        f"official {code}",
        zip_code,
        rank,
    )


def make_lookup_response(response_id, number, body, at="2021-01-01"):
    return response_id, key(number), body, at


def make_matching_reply(number, code="B1"):
    return make_reply_body([candidate(str(number), code=code)])


MISS = make_reply_body([], "0")
REFUSAL = make_reply_body([], "0", error_code="E0001")

register_example(
    "employee_entitlements",
    [
        ("E1", "web", 11, 1),
        ("E1", "app", 11, 2),
        ("E2", "web", 11, 1),
        ("E2", "app", 11, 2),
    ],
)
register_example(
    "mapping_direction",
    [
        ("N", "web", 1, 2),
        *[("N", "app", 1, 0)] * 2,
        ("N", "tv", 2, 0),
        ("R", "web", 1, 1),
        ("R", "0990", 122, 0),
    ],
    discount_setup=SETUP + make_channel_mappings(("0990", 122, "R")),
    usage_history=[use(1), use(None, at=None), use(1, channel="shop")],
    line_discount=[discount(1), discount(1, brand=122, kind="COUPON")],
)
register_example(
    "rollup_backfill",
    [
        ("E1", 11, "2020-06-01", 1, 1, "same"),
        ("E1", 11, "2020-07-01", 4, None, "new"),
        ("E1", 11, "2021-05-01", 24, 16, "restated"),
        ("E1", 11, "2021-06-01", None, None, "same"),
    ],
    usage_history=[
        use(1, at="2020-06-10"),
        use(2, at="2020-06-30 23:59", loaded="2021-05-16"),
        use(4, at="2020-07-01", loaded="2021-05-16"),
        use(8, at="2021-05-01"),
        use(16),
        use(None, at="2021-06-02"),
    ],
)

_UNMATCHED_USAGE = [
    use(1, None),
    use(2, "e1"),
    use(4, "E3", None),
    use(None, "E4", None),
    use(64, "E3", at=None),
]
_UNMATCHED_USAGE += [
    use(8, channel="shop"),
    use(None, channel="tv"),
    use(16, channel="app"),
    use(-32, "E2"),
]
register_example(
    "unattributed_usage",
    [
        (MAY, "web", "unknown_employee", 2, 1, 3),
        (MAY, None, "no_policy", 2, 2, 4),
        (MAY, "shop", "unmapped_channel", 1, 1, 8),
        (MAY, "tv", "not_covered", 1, 1, None),
    ],
    usage_history=_UNMATCHED_USAGE,
)
register_example(
    "rollup_reconciliation",
    [("L1", MAY, -8, 8, 16, 0), ("L9", MAY, 4, 4, 0, 0), (None, MAY, 3, 3, 0, 0)],
    usage_history=_UNMATCHED_USAGE,
)

_LATE_USAGE = [
    use(1, at="2021-03-31 23:59", loaded="2021-05-01"),
    use(2, at="2021-03-01", loaded="2021-05-02"),
    use(4, at="2021-03-01", loaded="2021-04-30"),
    use(8, at="2021-03-01 00:00:00.000001", loaded="2021-04-30"),
    use(None, None, at="2021-04-01", loaded="2021-03-01"),
]
register_example(
    "missed_usage",
    [
        ("E1", "2021-03", "late", 2, 3, "2021-05-02"),
        ("E1", "2021-03", "midnight", 1, 4, "2021-04-30"),
        (None, "2021-04", "midnight", 1, None, "2021-03-01"),
    ],
    usage_history=_LATE_USAGE,
)
register_example(
    "usage_arrival_lag",
    [("web", 0, 1, None, 0.2), ("web", 1, 2, 12, 0.6), ("web", 2, 2, 3, 1.0)],
    usage_history=_LATE_USAGE,
)
register_example(
    "combined_employee_discount",
    [
        ("E1", MAY, 5, Decimal("9.9999"), Decimal("14.9999"), "both"),
        ("E1", "2021-06", 0, 0, 0, "history"),
        ("E2", MAY, 0, 0, 0, "ledger"),
    ],
    usage_history=[use(5), use(None, at="2021-06-02"), use(7, "  ")],
    order_header=[(1, "A", "E1", "2021-05-02"), (2, "B", "E2", "2021-05-02")],
    order_line=[make_order_line(1, ordered=3), make_order_line(2, order_id=2)],
    line_discount=[discount(1), discount(2, None, order_id=2)],
)
register_example(
    "employee_usage_trend",
    [
        ("E1", "2020-11-01", 5, None, 5),
        ("E1", "2020-12-01", 0, -5, 5),
        ("E1", "2021-01-01", 7, 7, 7),
        ("E1", "2021-02-01", -2, -9, 5),
        ("E2", "2021-05-01", 0, None, 0),
    ],
    usage_history=[
        use(5, at="2020-11-30"),
        use(7, at="2021-01-01"),
        use(-2, at="2021-02-09"),
        use(None, "E2"),
    ],
)
register_example(
    "usage_subtotals",
    [
        (entity_level + level, entity, channel, month, *metrics)
        for entity_level, entity, *metrics in (
            (0, "L1", 1, 1, 1),
            (0, None, 2, 1, 2),
            (4, None, 3, 2, 3),
        )
        for level, channel, month in (
            (0, "web", MAY),
            (1, "web", None),
            (2, None, MAY),
            (3, None, None),
        )
    ],
    usage_history=[use(1), use(2, "E4"), use(None, None), use(4, at=None)],
)
register_example(
    "top_discount_users",
    [
        ("L1", MAY, "E10", 1, 9, 59),
        *(("L1", MAY, f"E0{n}", n + 2, 5, 59) for n in range(9)),
    ],
    employee=[*((f"E{n:02d}", "L1") for n in range(11)), ("X", None)],
    usage_history=[
        *(use(5, f"E{n:02d}") for n in range(11)),
        use(4, "E10", None),
        use(99, "X"),
    ],
)
register_example(
    "usage_outliers",
    [(None, "web", None, 14, 13)],
    usage_history=[
        *map(use, (-5, 0, 1, 2, 2, 2, 3, 3, 13)),
        use(14, None, at=None),
        use(999, channel=None),
    ],
)
register_example(
    "approx_discount_quantiles",
    [
        (None, MAY, 1, *[Decimal("2469135801234.5679")] * 3),
        ("web", MAY, 2, *[Decimal("-0.0001")] * 3),
    ],
    usage_history=[
        use("2469135801234.5679", channel=None),
        use("-0.0001"),
        use("-0.0001"),
        use(None),
    ],
)
register_example(
    "ledger_double_counts",
    [(1, "A", "E1", 4, 2, 2, 180), (2, "A", "E1", 2, 1, 2, None)],
    discount_setup=SETUP + make_channel_mappings(("app", 1, "R")),
    order_header=[(1, "A", "E1", None)],
    order_line=[
        make_order_line(1),
        make_order_line(2, None),
        make_order_line(3, cancelled=1),
    ],
    line_discount=[
        discount(1),
        discount(1),
        discount(1, brand=2),
        discount(2),
        discount(3),
    ],
    claim_line=[(1, 1, 1, 30, "2021-05-02")],
)
register_example(
    "discount_rate_audit",
    [(1, 15, 100, 10, 10, 5), (2, 19, 100, 20, 20, -1)],
    discount_setup=SETUP
    + make_setup_rows(
        group_brand_group=[{"group_id": 11, "brand_group_id": 52}],
        brand_group=[{"brand_group_id": 52, "discount_ratio": "20"}],
        brand_group_brand=[{"brand_group_id": 52, "brand_id": 1}],
    ),
    order_line=[
        make_order_line(1, 85),
        make_order_line(2, 81),
        make_order_line(3, "89.0001"),
        make_order_line(4, 50),
        make_order_line(5, None),
    ],
    line_discount=[
        *map(discount, (1, 2, 3, 4, 5), (15, 19, "10.9999", 10, 10)),
        discount(4, 40, kind="COUPON"),
    ],
)
register_example(
    "goods_claim_rates",
    [(500, 2, 1, 2, 1, 100, 60, 0.5), (None, 1, 1, 0, 0, 0, 0, 1.0)],
    order_line=[
        make_order_line(1, ordered=2, cancelled=1),
        make_order_line(2, 10, ordered=None),
        make_order_line(3, None, 2, None, None),
    ],
    claim_line=[(1, 1, 1, 30), (1, 1, 1, 30), (2, 9, 2, 99), (3, 2, 3, None)],
)
register_example(
    "claim_aging",
    [("2021-01", 0, 1, 10, 10), ("2021-01", 1, 1, 0, 10), ("2021-01", 3, 2, 10, 20)],
    order_header=[(1, "A", "E1", "2021-01-31"), (2, "B", " ", "2021-01-31")],
    claim_line=[
        (1, 1, 1, 10, "2021-01-31"),
        (2, 1, None, None, "2021-02-01"),
        *[(3, 1, 1, 5, "2021-04-30")] * 2,
        (4, 2, 2, 99, "2021-01-31"),
    ],
)
register_example(
    "bulk_buying",
    [("E1", 500, 30, "2021-01-30", 45)],
    order_header=[(day, "A", "E1", f"2021-01-{day:02d} 12:00") for day in (1, 30, 31)],
    order_line=[
        *(make_order_line(day, order_id=day, ordered=15) for day in (1, 30, 31)),
        *(
            make_order_line(100 + day, order_id=day, goods=501, ordered=15)
            for day in (1, 31)
        ),
        make_order_line(200, goods=502, ordered=30, cancelled=1),
    ],
)
register_example(
    "stock_lot_spans",
    [
        ("7", "A", "2020-02-28", "2020-03-01", 3, 4),
        ("7", "A", "2020-03-03", "2020-03-03", 1, 1),
        ("7", "B", "2020-02-29", "2020-02-29", 1, 1),
    ],
    stock_lot=[
        *(
            ("7", day, "A")
            for day in "20200228 20200229 20200229 20200301 20200303 20210229 18991231".split()
        ),
        ("7", "20200302", ""),
        ("7", "20200229", "B"),
    ],
)
register_example(
    "duplicate_customer_addresses",
    [("C", key(1), "101호", 3, 2, 2), ("C", key(1), "", 2, 1, 6)],
    delivery_address=[
        delivery("C", 1, text(1, " 101호"), saved="2021-01-02"),
        delivery("C", 2, "가람동 1", f"{key(1)} 101호", saved="2021-01-02"),
        delivery("C", 3, text(1, " 101호")),
        delivery("C", 4, text(1, " 1동 101호")),
        *(
            delivery(customer, seq, text(1))
            for customer, seq in (("C", 5), ("C", 6), ("D", 1))
        ),
    ],
)
register_example(
    "customer_address_history",
    [
        ("C", 1, "B1", "2021-01-01", "2021-01-04", 2),
        ("C", 2, "B2", "2021-01-04", "2021-01-04", 1),
        ("C", 3, "B1", "2021-01-04", None, 1),
    ],
    gazetteer=[make_building("B1", 1), make_building("B2", 2)],
    delivery_address=[
        delivery("C", seq, text(number), saved=f"2021-01-0{day}")
        for seq, number, day in ((9, 1, 1), (2, 9, 2), (3, 1, 3), (4, 2, 4), (5, 1, 4))
    ],
)
register_example(
    "postcode_top_buildings",
    [
        ("04500", "B4", 1, 2, 2, 2 / 7),
        ("04500", "B1", 2, 1, 1, 1 / 7),
        ("04500", "B2", 3, 1, 1, 1 / 7),
    ],
    gazetteer=[
        *(make_building(f"B{n}", n) for n in (1, 2, 3)),
        make_building("B4", 4, "045-00"),
        make_building("B5", 5, None),
    ],
    delivery_address=[
        delivery(customer, seq, text(n))
        for seq, (customer, n) in enumerate(zip("CCCCCCCD", "12333544"))
    ],
)
register_example(
    "customer_households",
    [
        *((customer, "A", 3) for customer in "ABC"),
        *(
            (customer, customer, 1)
            for customer in ["D", "E", *(f"O{n}" for n in range(11))]
        ),
        *((f"T{n}", "T0", 10) for n in range(10)),
    ],
    delivery_address=[
        *(
            delivery(customer, n, text(n, " 101호"))
            for customer, n in (("A", 1), ("B", 1), ("B", 2), ("C", 2))
        ),
        *(delivery(customer, 1, text(1)) for customer in "DE"),
        *(delivery(f"T{n}", 1, text(3, " 1호")) for n in range(10)),
        *(delivery(f"O{n}", 1, text(4, " 1호")) for n in range(11)),
    ],
)

_MULTI_MATCH_KEY_TABLES = {
    "gazetteer": [
        make_building("B0", 1, None, 2, ""),
        make_building("B1", 1, "Z1"),
        make_building("B2", 1, "Z2", None, "서구"),
        make_building("B3", 1, "Z2", 5, "서구"),
        make_building("B6", 2),
        make_building("B5", 2),
    ],
    "address_book": book("서울 서구 가람로 1", "서울  강서구 가람로 1", text(9)),
    "delivery_address": [delivery("C", 1, text(1), text(1))],
}
register_example(
    "district_aware_match",
    [(1, key(1), "B1", "B3", "Z2", True), (2, key(1), "B1", "B1", "Z1", False)],
    **_MULTI_MATCH_KEY_TABLES,
)
register_example(
    "gazetteer_key_collisions",
    [(key(1), 4, 3, 2, "B1", 4), (key(2), 2, 1, 1, "B5", 0)],
    **_MULTI_MATCH_KEY_TABLES,
)
register_example(
    "lookup_gazetteer_disagreements",
    [
        (key(2), "service_only", "B2", "04500", None, None),
        (key(3), "gazetteer_only", None, None, "B3", "04500"),
        (key(4), "other_building", "B4", "04500", "X4", "Z4"),
        (key(5), "other_zip", "B5", "04500", "B5", None),
    ],
    gazetteer=[
        make_building("B1", 1),
        make_building("B3", 3),
        make_building("X4", 4, "Z4"),
        make_building("B5", 5, None),
    ],
    lookup_response=[
        *(
            make_lookup_response(n, n, make_matching_reply(n, f"B{n}"))
            for n in (1, 2, 4, 5, 6)
        ),
        *(make_lookup_response(n, n, MISS) for n in (3, 7)),
        make_lookup_response(8, 6, None),
    ],
)
register_example(
    "delivery_column_conflicts",
    [
        ("C", 12, key(1), key(2), "B1", "B2", "two_buildings"),
        ("C", 91, key(9), key(1), None, "B1", "blocked_match"),
        ("C", 19, key(1), key(9), "B1", None, "street_misses"),
        ("C", 89, key(8), key(9), None, None, "both_miss"),
    ],
    gazetteer=[make_building("B1", 1), make_building("B2", 2)],
    delivery_address=[
        delivery("C", pair, text(pair // 10), key(pair % 10))
        for pair in (12, 91, 19, 89, 11)
    ],
)
register_example(
    "fuzzy_road_match",
    [
        (key(1, "가롬로"), key(1), "B1", 2),
        (key(1, "가롬로"), key(1, "가림로"), "B2", 2),
        (key(1, "가람람로"), key(1), "B1", 1),
        (key("2-1", "가로"), key("2-1"), "B3", 1),
    ],
    gazetteer=[
        make_building("B1", 1),
        make_building("B2", 1, road="가림로"),
        make_building("B3", 2, sub="1"),
    ],
    address_book=book(
        *(
            f"서울 {raw_address}"
            for raw_address in "가롬로 1,가롬로 1,가람람로 1,람가로 1,가롬로 2,가로 2-1,가람로 1".split(
                ","
            )
        )
    ),
)
register_example(
    "province_alias_suggestions",
    [("서울시", SEOUL, 2, 3, "province"), ("중구", SEOUL, 1, 1, "district")],
    gazetteer=[
        make_building("B1", 1),
        make_building("B2", 1, road="바다로", province="부산광역시"),
    ],
    address_book=book(
        *(
            f"{prefix} 가람로 1"
            for prefix in ("서울시", "서울시", " 서울", "중구", "한국", "부산")
        ),
        *(f"{prefix} 바다로 1" for prefix in ("서울시", "한국")),
    ),
)
register_example(
    "nearest_building_number",
    [(key(12), "B2", "04500", 2), (key("14-3"), "B3", "04500", 0)],
    gazetteer=[
        make_building("B1", 10, rank=None),
        make_building("B2", 10),
        make_building("B3", 14),
        make_building("B4", 12, None, sub="5"),
    ],
    address_book=book(text(12), text("14-3"), text(1234567890), text(10)),
)
register_example(
    "lot_address_conversion",
    [
        (1, "중구 가람동 1", "B2", 2, 3),
        (2, "중구 가람동 2", "B1", 1, 2),
        (3, "중구 가람동 1-1", None, 0, 0),
    ],
    gazetteer=[make_building("B1", 1), make_building("B2", 2)],
    address_book=book(
        *(text(lot, road="가람동") for lot in (1, 2, "1-1")),
        text(1, " (중구 가람동 1)"),
    ),
    delivery_address=[
        delivery("C", seq, text(lot, road="가람동"), text(n))
        for seq, (lot, n) in enumerate(zip("111122", "122921"))
    ],
)
register_example(
    "address_repair_run",
    [
        (1, "respaced", "B2", "official B2", "04500"),
        (2, "exact", "B1", "official B1", "04500"),
        (3, "province", "B1", "official B1", "04500"),
        (4, "road", "B1", "official B1", "04500"),
        (5, "lot", "B3", "official B3", None),
        *((n, "unresolved", None, None, None) for n in (6, 7, 8, 9)),
    ],
    gazetteer=[
        make_building("B1", 1),
        make_building("B2", 5, road="가람로1길"),
        make_building("B3", 1, None, road="가림로"),
    ],
    address_book=[
        *book(
            text(1, "길 5"),
            text(1),
            "서울시 가람로 1",
            text(1, road="가람람로"),
            text(1, road="가람동"),
            text(1, road="가롬로"),
            text(2, road="가람동"),
            "서울시 가람람로 1",
            None,
        ),
        (10, text(1), "N", "2021-01-01"),
    ],
    delivery_address=[
        delivery("C", seq, text(lot, road="가람동"), text(1, road=road))
        for seq, (lot, road) in enumerate([(1, "가림로"), (2, "가림로"), (2, "가람로")])
    ],
)
register_example(
    "road_spelling_clusters",
    [
        (SEOUL, "가람로", 1, True, "가람로", 2),
        (SEOUL, "가람람로", 3, False, "가람로", 2),
        (SEOUL, "가림로", 1, True, "가림로", 1),
        (SEOUL, "바다로", 1, False, "바디로", 2),
        (SEOUL, "바디로", 2, False, "바디로", 2),
        (SEOUL, "나무1길", 1, False, "나무1길", 1),
        (SEOUL, "나무2길", 1, False, "나무2길", 1),
    ],
    gazetteer=[make_building("B1", 1), make_building("B2", 1, road="가림로")],
    address_book=book(
        *(
            f"서울 {road} 1"
            for road in "가람로 가람람로 가람람로 가람람로 가림로 바다로 바디로 바디로 나무1길 나무2길".split()
        )
    ),
)
register_example(
    "lookup_service_health",
    [
        ("2021-05-01", 2, 1, 1, 1, 1.0),
        ("2021-05-07", 1, 1, 0, 0, 2 / 3),
        ("2021-05-08", 1, 1, 0, 0, 0.0),
    ],
    lookup_response=[
        make_lookup_response(1, 1, None, "2021-05-01"),
        make_lookup_response(2, 1, REFUSAL, "2021-05-01 23:59"),
        make_lookup_response(3, 1, make_matching_reply(1), "2021-05-07"),
        make_lookup_response(4, 1, MISS, "2021-05-08"),
    ],
)

_ATTEMPTED_KEY_TABLES = {
    "address_book": book(*map(text, (1, 2, 3, 4, 5, 5)), f" {text(1)}"),
    "lookup_response": [
        make_lookup_response(2, 1, None),
        make_lookup_response(1, 1, MISS, "2021-01-02"),
        make_lookup_response(3, 1, make_matching_reply(1), "2021-01-02"),
        *(make_lookup_response(n, 2, "<html>") for n in (4, 5)),
        make_lookup_response(6, 4, make_matching_reply(4)),
        make_lookup_response(7, 4, MISS),
        make_lookup_response(8, 5, make_matching_reply(9)),
    ],
}
register_example(
    "lookup_retry_rounds",
    [
        (1, 2, "no_result", None),
        (2, 2, "error", None),
        (4, 1, "matched", "B1"),
        *((n, 1, "no_exact_match", None) for n in (5, 6)),
        *((n, 0, "unasked", None) for n in (3, 7)),
    ],
    **_ATTEMPTED_KEY_TABLES,
)
register_example(
    "address_match_rates",
    [("book", SEOUL, 6, 1, 1, 2, 1, 1, 1 / 6), ("book", "", 1, 0, 0, 0, 0, 1, 0)],
    **_ATTEMPTED_KEY_TABLES,
)
register_example(
    "top_missed_keys",
    [
        (key(2), 1, "error", 3, 2),
        *((key(n), n - 98, "unasked", 1, 1) for n in range(100, 199)),
    ],
    address_book=book(*map(text, [*range(100, 200), 3, 2, 2, 1, 1, 1, 1]), key(2)),
    lookup_response=[
        make_lookup_response(1, 1, make_matching_reply(1)),
        make_lookup_response(2, 2, None),
    ],
)
register_example(
    "pending_batch",
    [("10", seq, text(1)) for seq in range(1, 1001)],
    delivery_address=[
        delivery("10", 0, text(1), saved="2021-04-30 23:59"),
        *(delivery("10", seq, text(1), saved="2021-05-01") for seq in range(1, 1002)),
        delivery("9", 1, text(2)),
    ],
    lookup_response=[make_lookup_response(1, 1, MISS)],
)
register_example(
    "backlog_requests",
    [(key(2), 1), (key(3), 2)],
    address_book=book(text(1), text(2), text(3)),
    delivery_address=[
        delivery("C", 1, text(1), text(4)),
        delivery("C", 2, None, text(3)),
    ],
    lookup_response=[
        make_lookup_response(1, 1, MISS),
        make_lookup_response(2, 2, None),
    ],
)
register_example(
    "first_exact_candidate",
    [
        (1, key(12), 1, f"{SEOUL} 중구 가람로 12", "B2", False),
        (2, key(12), 1, f"{SEOUL} 중구 가람로 12", "B1", True),
        (3, key(12), 0, f"{SEOUL} 중구 가람로 12", "B1", False),
    ],
    lookup_response=[
        make_lookup_response(
            1,
            12,
            make_reply_body([candidate(sub="1"), candidate(code="B2"), candidate()]),
        ),
        make_lookup_response(
            2, 12, make_reply_body([candidate(road=None), candidate()])
        ),
        make_lookup_response(3, 12, make_reply_body([candidate(), None], "0")),
        make_lookup_response(4, 12, make_matching_reply(13)),
    ],
)
