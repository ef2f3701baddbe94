"""Small shop datasets for tests. All rows are synthetic, including the deliberately malformed payloads and strings."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_CART_TYPE = pa.list_(pa.struct({"sku": _TEXT, "quantity": _INT}))
TABLE_SCHEMAS = {
    "order_headers": dict(
        order_id=_ID,
        shopper_id=_ID,
        order_date=_TIME,
        payment=_TEXT,
        status=_TEXT,
        received_at=_TIME,
    ),
    "order_lines": dict(
        order_id=_ID,
        line_no=_INT,
        product_id=_ID,
        quantity=_INT,
        amount_cents=_ID,
        received_at=_TIME,
    ),
    "products": dict(
        product_id=_ID, sku=_TEXT, product_name=_TEXT, leaf=_TEXT, price_cents=_ID
    ),
    "taxonomy": dict(leaf=_TEXT, parent=_TEXT),
    "status_changes": dict(
        change_id=_ID, order_id=_ID, status=_TEXT, changed_at=_TIME, received_at=_TIME
    ),
    "web_checkouts": dict(
        checkout_id=_ID,
        shopper_id=_ID,
        checkout_at=_TIME,
        payment=_TEXT,
        cart=_CART_TYPE,
        received_at=_TIME,
    ),
    "receipt_feed": dict(message_id=_ID, payload=_TEXT, received_at=_TIME),
    "itemset_archive": dict(
        run_id=_ID, line_no=_INT, study=_TEXT, itemsets=_TEXT, support=pa.float64()
    ),
    "lineitem": dict(l_orderkey=_ID, l_partkey=_ID),
    "part": dict(p_partkey=_ID, p_brand=_TEXT, p_type=_TEXT),
}

NOON = datetime(2023, 6, 1, 12)
# A local time that does not exist in New York because it falls in the spring-forward DST gap.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

TEA, HONEY, HOSE, LAMP = 1, 2, 3, 4
CATALOGUE = {
    "taxonomy": [
        ("tea", "pantry"),
        ("honey", "pantry"),
        ("hoses", "garden"),
        ("灯笼", "节庆"),
    ],
    "products": [
        (TEA, "K-tea", "Tea", "tea", 100),
        (HONEY, "K-honey", "Honey", "honey", 200),
        (HOSE, "K-hose", "Hose", "hoses", 300),
        (LAMP, "K-lamp", "Lantern", "灯笼", 400),
    ],
}


def write_shop(data_dir: Path, base: str | None = None, **rows: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet, appending ``rows`` to those of the ``base`` dataset if given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(columns)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows.get(name, [])], schema
        )
        if base:
            base_table = pq.read_table(
                Path(base, f"{name}.parquet"), columns=list(columns)
            )
            table = pa.concat_tables([base_table.cast(schema), table])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def header(
    order_id, at=NOON, payment="coins", status="paid", shopper=None, received=None
) -> tuple:
    return order_id, shopper, at, payment, status, received or at or NOON


def lines(order_id, product_ids, received=NOON, first=1, amount=100) -> list[tuple]:
    return [
        (order_id, line_no, product_id, 1, amount, received)
        for line_no, product_id in enumerate(product_ids, first)
    ]


def make_checkout(checkout_id, skus, at=NOON, received=None) -> tuple:
    cart = None if skus is None else [{"sku": sku, "quantity": 1} for sku in skus]
    return checkout_id, None, at, "coins", cart, received or at or NOON


def make_receipt(receipt_no, skus, **overrides) -> str:
    body = {
        "receipt_no": receipt_no,
        "order_date": "2023-04-09T11:52:28",
        "payment": "coins",
    }
    return json.dumps(
        {**body, "lines": [{"sku": sku, "quantity": 1} for sku in skus], **overrides}
    )


def make_edge_case_tables(base: str) -> dict[str, list[tuple]]:
    """Build edge-case rows to append to the ``base`` dataset, reusing its products."""
    sold_product_ids = (
        pq.read_table(Path(base, "order_lines.parquet"))
        .to_pandas()["product_id"]
        .dropna()
    )
    top_products = [
        int(product_id) for product_id in sold_product_ids.value_counts().index[:400]
    ]
    sku_by_product = (
        pq.read_table(Path(base, "products.parquet"))
        .to_pandas()
        .set_index("product_id")["sku"]
    )
    skus = list(sku_by_product.reindex(top_products).dropna())
    return {
        # "a" + "b_c" and "a_b" + "c" produce the same token, which also collides with a parent category name.
        "taxonomy": [("b_c", "a"), ("c", "a_b"), (' say "hi" ', "a_b_c"), ("😀", "～")],
        # Products -1 and 1 share a SKU.
        "products": [
            (product_id, f"odd-{abs(product_id)}", None, leaf, None)
            for product_id, leaf in [
                (-1, "b_c"),
                (0, "c"),
                (1, ' say "hi" '),
                (2**62, "😀"),
                (3, "Tea"),
                (4, None),
            ]
        ],
        **_make_edge_case_orders(top_products),
        "status_changes": _make_edge_case_changes(),
        "web_checkouts": _make_edge_case_checkouts(skus),
        "receipt_feed": _make_edge_case_receipts(skus),
        "itemset_archive": _make_edge_case_archive(),
        "lineitem": [(-1, None), (-1, -5), (-2, -6), (-2, 1), (-2, 1)],
        "part": [(-5, None, "SMALL"), (-6, "Brand#1", None)],
    }


def _make_edge_case_orders(top_products: list[int]) -> dict[str, list[tuple]]:
    headers = [
        header(1, shopper=1),
        header(2, status="refunded"),
        header(3, at=None, shopper=1),
    ]
    # Two wide orders (one extends past the first page of line numbers) and one order with no usable lines.
    order_lines = (
        lines(1, top_products * 3)
        + lines(2, top_products[60:360], first=-5)
        + lines(3, [None, 3, 4, 99])
    )
    for order_id in range(10, 110):
        payment = ["", None, "coins "][order_id % 3]
        status = ["refunded", None, "Refunded", "paid"][order_id % 4]
        headers.append(
            header(
                order_id,
                DST_GAP_TIME + order_id // 50 * 700 * DAY,
                payment,
                status,
                shopper=order_id % 2,
            )
        )
        amount = [900, 0, None, -5, 7000][order_id % 5]
        order_lines += lines(
            order_id, [-1, 0, 1, 2**62, 1][order_id % 3 :], DST_GAP_TIME, amount=amount
        )
    for order_id, offset in enumerate(
        [DAY, DAY + TICK, -DAY, -DAY - TICK, 400 * DAY, -400 * DAY], 200
    ):
        headers.append(header(order_id, DST_GAP_TIME - offset, received=DST_GAP_TIME))
        order_lines += lines(order_id, [None], DST_GAP_TIME) + lines(
            order_id, top_products[:3], DST_GAP_TIME + offset, first=2
        )
    order_lines += lines(300, top_products[:5])
    return {
        "order_headers": headers + headers[:20] * 5,
        "order_lines": order_lines + order_lines[1000:1700],
    }


def _make_edge_case_changes() -> list[tuple]:
    offsets = [
        timedelta(0),
        -TICK,
        30 * DAY,
        30 * DAY + TICK,
        timedelta(seconds=2) - TICK,
    ]
    changes = [
        (i, 10 + i, "line_refunded", DST_GAP_TIME + offset, NOON)
        for i, offset in enumerate(offsets)
    ]
    changes += [
        (20, 20, "refunded", NOON, NOON + 900 * DAY),
        (21, 20, "paid", NOON, NOON - 800 * DAY),
        (22, 20, None, NOON + DAY, NOON),
        (23, 21, "refunded", DST_GAP_TIME + DAY, NOON - 800 * DAY),
        (24, -7, "refunded", NOON, NOON),
    ]
    return changes * 2


def _make_edge_case_checkouts(skus: list[str]) -> list[tuple]:
    monday = datetime(2023, 3, 13)
    carts = [None, [], [None, "unknown"], skus, skus[:4] * 2]
    checkouts = [make_checkout(i, cart) for i, cart in enumerate(carts)] + [
        make_checkout(9, skus[:4], at=None)
    ]
    for i, delay in enumerate([timedelta(0), -TICK, 7 * DAY, 7 * DAY + TICK], 1):
        checkouts.append(make_checkout(10 * i, skus[:4], monday, monday + delay))
        checkouts.append(
            make_checkout(10 * i + 1, skus[:4], monday - TICK, monday - TICK + delay)
        )
    return checkouts * 2 + [(99, None, NOON, None, [None], NOON)]


def _make_edge_case_receipts(skus: list[str]) -> list[tuple]:
    valid_payload = make_receipt("X1", skus[:3])
    payloads = [
        valid_payload,
        make_receipt("X1", skus[3:5]),
        f" \n{make_receipt('X2', skus[:1] * 2)}\t",
        valid_payload + " tail",
        valid_payload + valid_payload,
        f"{valid_payload},{valid_payload}",
        f"[{valid_payload}]",
        valid_payload.replace('"', "'"),
        *("null", "7", '"text"', "{}", " ", None),
        make_receipt(5, skus[:1]),
        make_receipt(["X3"], skus[:1]),
        *(
            make_receipt("X4", skus[:1], order_date=date)
            for date in ("2023-02-29T10:00:00", "2023-04-09 11:52:28", 20230409)
        ),
        *(
            make_receipt("X4", skus[:1], order_date=f"2023-04-09T{time}")
            for time in ("11:52:60", "11:52:28Z", "11:52:28\n")
        ),
        *(make_receipt("X5", [], lines=value) for value in ([], {}, "[1]", None)),
        make_receipt(
            "X6",
            [],
            lines=[1, None, [], {"sku": 5}, {"sku": skus[0], "quantity": "many"}],
        ),
        make_receipt("X7", skus[:2], payment=3, order_date="2023-03-12T02:30:00"),
        make_receipt("X8", skus[:2], payment="chèque"),
        make_receipt("X9", skus[:2]),
        make_receipt("X9", ["unknown"]),
    ]
    messages = [
        (message_id, payload, NOON) for message_id, payload in enumerate(payloads, 1)
    ]
    return messages * 2 + [
        (-1, make_receipt("X8", skus[5:6], payment=""), NOON + 900 * DAY)
    ]


def _make_edge_case_archive() -> list[tuple]:
    items = [f"m{i:02d}" for i in range(40)]
    raw_itemsets = [
        *(", ".join(subset) for subset in (items, items[:15], items[15:])),
        *(
            "a, a, a_b_c",
            "a_b_c, a",
            "a",
            "a_b_c",
            "a, a_b, a_b_c, ～",
            "a, ",
            ", ",
            " a",
            'line\nbreak, "q"',
            "a\\",
        ),
        *(
            "frozenset({'x, y', \"it's\"})",
            "frozenset({'x, y'})",
            'frozenset({"it\'s"})',
            "frozenset({''})",
        ),
        *(
            "frozenset({})",
            "frozenset({'a',})",
            "frozenset({'a','b'})",
            "frozenset({'a'})\n",
            "Frozenset({'a'})",
        ),
        *("", None, "carriage\r\nreturn"),
    ]
    rows = [
        (-1, line_no, "category", text, 0.25)
        for line_no, text in enumerate(raw_itemsets, 2)
    ]
    rows += [
        (-2, line_no, "category", "a", invalid_support)
        for line_no, invalid_support in enumerate(
            [0.0, -1.0, 1.5, None, float("nan")], 2
        )
    ]
    return rows + rows[:5] + [(-3, 2, "refund", "a", 1.0)]
