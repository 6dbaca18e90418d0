"""Small edge-case input tables with nulls, ties, duplicates, orphaned keys and boundary values.

All rows are synthetic, including the deliberately malformed addresses and API responses.
"""

import random
import unicodedata

from tallyroad.operators.orders.ledger import STAFF_DISCOUNT
from tests.support import SIMPLE_SETUP, candidate, make_reply_body, make_setup_rows

_rng = random.Random(7)


def _generate_rows(num_rows: int, *column_choices: list) -> list[tuple]:
    return [
        tuple(_rng.choice(values) for values in column_choices) for _ in range(num_rows)
    ]


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


_ARRIVAL_TIMES = [
    "2020-01-01 00:00:00",
    "2020-07-01 00:00:00",
    "2020-12-31 23:59:59.999999",
    "2021-01-01 00:00:00",
    "2021-03-14 02:30:00",
    "2021-03-14 03:00:00",
    "2021-04-29 00:00:00",
    "2021-04-30 23:45:00",
    "2021-05-01 00:00:00",
    "2021-05-01 00:30:00",
    "2021-05-01 01:00:00.000001",
    "2021-05-04 00:00:00",
    "2021-05-16 00:00:00",
    "2021-06-30 12:00:00",
]
_EVENT_TIMES = [
    *_ARRIVAL_TIMES,
    None,
    "1969-12-31 23:45:00",
    "1970-01-01 00:20:00",
    "2021-11-05 00:00:00",
]
_EMPLOYEES = [
    "E1",
    "E1",
    "E1",
    "E2",
    "E3",
    "E4",
    "E5",
    "e1",
    "E1 ",
    "",
    "  ",
    "\t",
    None,
    "test",
]
_CHANNELS = ["web", "web", "471", "FD2", "WEB", "web ", "", None]
_CUSTOMERS = [*["guest"] * 40, "", "é", *map(str, range(80))]
_DISCOUNT_TYPES = [*[STAFF_DISCOUNT] * 6, STAFF_DISCOUNT.lower(), None]
_AMOUNTS = [
    "100",
    "100",
    "25000",
    "50000",
    "0.0001",
    "333.3333",
    "-7.5",
    "0",
    "9999999.9999",
    None,
]

ADDRESS_TEXTS = [
    *["서울 중구 가람로 12 101호"] * 4,
    "서울특별시 동구 가람로 12 1동 101호 (가람동)",
    "서울 중구 가람로 12 - 3 202호",
    "서울 중구 가람로 12  - 3",
    "서울 중구 가람로 31길 12",
    "서울 중구 가람로31길12",
    "서울 중구 가람로 14 303호",
    "서울 중구 가람로 5-",
    "서울 중구 가람로 0000000012",
    "서울 중구 가람로 1２",
    "서울 중구 가름로 12",
    "서울 중구 가롬로 12",
    "서울 중구 가가람로 12",
    "서울 중구 람로 12-3",
    "서울  중구 가람로 12",
    " 서울 중구 가람로 12",
    "\t서울　 중구 가람로 16 101호",
    "서울시 중구 가람로 12",
    "서울 가| 3 가람로 1",
    "부산 중구 ABC로 55 *~%+ 🎁",
    unicodedata.normalize("NFD", "서울 중구 가람로 12"),
    "서울 중구 가람로 16 (" + "문 앞에 두세요\n" * 150 + ")",
    "서울 중구 가람동 12-3",
    "서울 중구 가람동 12-3",
    "서울 중구 누리동 7",
    "",
    None,
]
_LOOKUP_KEYS = [
    f"서울특별시 가람로 {number}" for number in ("12", "12", "12-3", "14", "16", "5-")
] + [" 가람로 12", "unused"]
_RESPONSE_BODIES = [
    *[
        make_reply_body(
            [
                candidate("12", "3", "B3"),
                candidate(),
                candidate(code="B2"),
                candidate("16", code="B9"),
            ],
            "4",
        )
    ]
    * 4,
    make_reply_body(
        [candidate(zipNo="045-01"), candidate("5", "", "B5")],
        2,
        ensure_ascii=True,
        indent=2,
    ),
    make_reply_body([candidate(12, 0, "", roadAddr="", zipNo=4500), None]),
    make_reply_body([candidate(road=None), candidate()]),
    make_reply_body([7, candidate()]),
    make_reply_body([candidate()], "00"),
    make_reply_body([], "0"),
    make_reply_body(None, "0", "E0001"),
    make_reply_body([]),
    make_reply_body(None),
    make_reply_body("none"),
    make_reply_body([candidate()], None),
    make_reply_body([candidate()], "n/a"),
    make_reply_body([candidate()])[:-1],
    make_reply_body([candidate()]) + " trailing",
    "<html>503</html>",
    None,
]

_ORDER_LINES = _add_row_ids(
    _generate_rows(
        160,
        list(range(1, 26)),
        [1, 2, None],
        [500, 500, 501, 502, 503, None],
        ['김치, "묶음" 🎁', "두부", "", None],
        [1, 3, 3, 32, 0, -1, None],
        [None, None, 0, 1, -1, -3, 40],
        _AMOUNTS,
    )
)
_ORDER_LINE_KEYS = [line[:2] for line in _ORDER_LINES] + [(999, 1), (1, 999)]

TABLES = {
    "usage_history": _generate_rows(
        700,
        _EMPLOYEES,
        _CHANNELS,
        _EVENT_TIMES,
        _AMOUNTS,
        [1, 1, 2, 0, -1, None],
        _ARRIVAL_TIMES,
    )
    + _generate_rows(
        30, ["E1"], ["web"], ["2021-04-30 23:45:00"], ["100"], [1], _ARRIVAL_TIMES
    ),
    "employee": [
        ("E1", "L1", [("010", "A"), ("020", None), ("020", "B"), (None, "Z")]),
        ("E2", "L2", [None, (None, "Z")]),
        ("E3", "L9", []),
        ("E4", None, None),
        ("", "L1", [None]),
    ],
    "discount_setup": SIMPLE_SETUP
    + make_setup_rows(
        channel_brand_map=[
            {"channel": "471", "brand_id": 1, "direction": "N"},
            {"channel": "471", "brand_id": 2, "direction": "N"},
            {"channel": "FD2", "brand_id": 2, "direction": "n"},
            {"channel": "WEB", "direction": "N"},
            {"brand_id": 2, "direction": "N"},
            {"channel": "471", "brand_id": 2, "direction": "R"},
            {"brand_id": 2, "direction": "R"},
        ],
        legal_policy=[
            {"legal_cd": "L2", "policy_id": 2},
            {"legal_cd": "L2", "policy_id": 2},
            {"policy_id": 1},
        ],
        discount_group=[{"group_id": 12, "policy_id": 2, "brand_group_id": 51}],
        group_brand_group=[
            {"group_id": g, "brand_group_id": b}
            for g, b in ((11, 52), (12, 52), (12, 53), (12, 54))
        ],
        brand_group=[
            {"brand_group_id": 52, "discount_ratio": "12.3455"},
            {"brand_group_id": 53},
            {"brand_group_id": 54, "discount_ratio": "50"},
        ],
        brand_group_brand=[
            {"brand_group_id": g, "brand_id": b}
            for g, b in ((52, 2), (53, 1), (54, 2), (52, 3))
        ],
    ),
    "order_header": _add_row_ids(
        _generate_rows(24, ["A", "B", "007", None], _EMPLOYEES, _EVENT_TIMES[:-3])
    )
    + [(77, "C", "E1", None)],
    "order_line": _ORDER_LINES,
    "line_discount": [
        (*key, *rest)
        for key, *rest in _generate_rows(
            260,
            _ORDER_LINE_KEYS,
            _DISCOUNT_TYPES,
            [1, 1, 2, 2, 3, None],
            [11, 11, 12, 12, 13, None],
            _AMOUNTS,
        )
        for _ in range(_rng.choice([1, 1, 1, 3]))
    ],
    "claim_line": [
        (claim_id, order_id, line_id, amount, claimed_at)
        for claim_id, (line_id, order_id), amount, claimed_at in _generate_rows(
            130, [1, 2], [*_ORDER_LINE_KEYS, (None, 1)], _AMOUNTS, _ARRIVAL_TIMES
        )
    ],
    "stock_lot": _generate_rows(
        120,
        ["1900013", "1900013 ", "7"],
        [
            "20210504",
            "20210505",
            "20210507",
            "20200228",
            "20200229",
            "20200301",
            "20210229",
            "18991231",
            "19000101",
        ]
        + ["2021055", "20210505\n", "２0210505", "", None],
        ["20210506", "A", "", None],
    ),
    "address_book": _add_row_ids(
        [(text, "Y", _ARRIVAL_TIMES[0]) for text in ADDRESS_TEXTS]
        + _generate_rows(
            90, ADDRESS_TEXTS, ["Y", "Y", "Y", "N", "y", None], _ARRIVAL_TIMES
        )
    ),
    "delivery_address": [
        (customer, seq, *rest)
        for seq, customer, *rest in _add_row_ids(
            _generate_rows(
                330,
                _CUSTOMERS,
                [*["0001"] * 8, "1", None],
                ADDRESS_TEXTS,
                ADDRESS_TEXTS,
                _ARRIVAL_TIMES,
            )
        )
    ],
    "gazetteer": [
        (
            "B0",
            "서울특별시",
            "",
            "가람로",
            "12",
            "0",
            "서울특별시 가람로 12",
            "04500",
            None,
        ),
        (
            "B1",
            "서울특별시",
            "중구",
            "가람로",
            "12",
            "0",
            "서울특별시 중구 가람로 12 (가람동)",
            "04500",
            2,
        ),
        (
            "B2",
            "서울특별시",
            "동구",
            "가람로",
            "12",
            "0",
            "서울특별시 동구 가람로 12",
            None,
            2,
        ),
        (
            "B3",
            "서울특별시",
            "중구",
            "가람로",
            "12",
            "3",
            "서울특별시 중구 가람로 12",
            "04500",
            1,
        ),
        ("B4", "서울특별시", None, "가람로", "16", "0", None, "045-00", 1),
        ("B5", "서울특별시", "중구", "가람로", "5", "", "", "", 1),
        (
            "B6",
            "서울특별시",
            "중구",
            "가람로31길",
            "12",
            "0",
            "서울특별시 중구 가람로31길 12",
            "04531",
            1,
        ),
        (
            "B7",
            "서울특별시",
            "중구",
            "가름로",
            "산1",
            "0",
            "서울특별시 중구 가름로 산1",
            "04532",
            1,
        ),
        (
            "B8",
            "서울특별시",
            "중구",
            "가람로",
            "30",
            None,
            "서울특별시 중구 가람로 30",
            "04533",
            1,
        ),
        ("BX", None, None, None, None, None, None, None, None),
    ],
    "lookup_response": _add_row_ids(
        [(_LOOKUP_KEYS[0], body, _ARRIVAL_TIMES[1]) for body in _RESPONSE_BODIES]
        + _generate_rows(
            70,
            _LOOKUP_KEYS,
            [*_RESPONSE_BODIES, *_RESPONSE_BODIES[:6] * 3],
            _ARRIVAL_TIMES,
        )
        + [
            (_LOOKUP_KEYS[0], _RESPONSE_BODIES[0], "2021-04-30 23:59:59"),
            (_LOOKUP_KEYS[0], _RESPONSE_BODIES[4], "2021-06-30 23:59:59"),
        ]
    ),
}
