"""Test the receipt parser against Python's JSON parser. All payloads are synthetic and intentionally corrupted."""

from __future__ import annotations

import json

from tests.shops import make_receipt
from tests.support import create_dataframe
from tillwise.sources.receipts import parse_receipts


def is_json_object(payload: str) -> bool:
    try:
        return isinstance(json.loads(payload), dict)
    except ValueError:
        return False


def test_rejects_truncated_and_corrupted_payloads_as_malformed(spark):
    valid_json = make_receipt(
        "R1", ["K-tea", "K-honey"], note={"extra": [1, "two"]}
    ).replace(" ", "")
    payloads = {
        valid_json + suffix
        for suffix in (f",{valid_json}]", ",0]", ",1] junk", ',"x"]', ',"', "]")
    }
    for pos in range(len(valid_json) + 1):
        payloads |= {
            valid_json[:pos],
            valid_json[:pos] + valid_json[pos + 1 :],
            valid_json[:pos] + "}",
        }
        payloads |= {
            valid_json[:pos] + char + valid_json[pos:] for char in '{}[],:"\\\nx'
        }
    parsed_df = parse_receipts(
        create_dataframe(spark, [(payload,) for payload in payloads], "payload string")
    )
    malformed = {
        row.payload for row in parsed_df.where("rejection = 'malformed'").collect()
    }
    assert malformed == {payload for payload in payloads if not is_json_object(payload)}


def test_accepts_receipt_with_duplicate_json_key(spark):
    payload = make_receipt("R1", ["K-tea"]).replace(
        '"quantity"', '"quantity": 5, "quantity"'
    )
    parsed = parse_receipts(
        create_dataframe(spark, [(payload,)], "payload string")
    ).first()
    assert (parsed.rejection, [tuple(line) for line in parsed.lines]) == (
        None,
        [("K-tea", 1)],
    )
