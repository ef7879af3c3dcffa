"""A small test dataset of edge-case rows.

All data is synthetic, and the malformed CSV and JSON are intentional.
"""

import json
from datetime import datetime, timedelta
from itertools import cycle, islice
from pathlib import Path

from returnrisk.schemas import MODEL_INPUTS, NUMERIC_INPUTS
from tests.helpers import LOADED_AT, order_line, shipment, write_tables

NAN = float("nan")

DATES = [
    *(
        "2024-02-29",
        "2024-03-02 23:59:59",
        "2024-03-03T00:00:00",
        "2024-03-25",
        "2024-03-05",
    ),
    *(
        "2023-02-29",
        "2024-03-02 24:00:00",
        "2024-3-2",
        "05/03/2024",
        "2024",
        "2024-03-02\n",
    ),
    *(" 2024-03-02", "0000-01-01", "2024-03-02 10:00", "", None, "2024-12-31"),
]
PINS = [
    "110001",
    "1234",
    "001234",
    "1234567",
    "123 456",
    "",
    "११०००१",
    "560001.0",
    None,
    "12345\n",
]
STATES = [
    *(
        "Korvath",
        "korvath",
        "\tKORVATH\xa0",
        "a&b o'CD",
        "x-y 5mm",
        "élvarra",
        "ज़ोरवानी",
        "nan",
    ),
    *("", "  ", None, "two  spaces", "\u2003Ashvaren\n"),
]
PRODUCTS = [
    *(
        "Mug",
        " Mug",
        "mug",
        'A "big", mug',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "🙂 cup",
    ),
    *(
        "lone\rreturn",
        "",
        "NA",
        '"',
        "\ufeffmarked",
        "x" * 5000,
        None,
        "#hash",
        '\\"',
        "\ttab\t",
    ),
    *("nul\x00", '""', "null"),
]
STATUSES = [
    "Delivered",
    "RTO",
    "shipped",
    "Return",
    "cancelled",
    "Delivered",
    "Exchange",
]
STATUSES += [" rto", None, "DELIVERED", "rto"]
PRICES = [
    200.0,
    200.01,
    500.0,
    1000.0,
    1001.0,
    0.0,
    -5.0,
    NAN,
    None,
    0.1,
    123456789.125,
    1e-7,
]

VALID_ORDER = dict.fromkeys(NUMERIC_INPUTS, 1) | {
    "price_category": "low",
    "state_clean": "Korvath",
}


def request_body(**overrides) -> str:
    """Serialize a valid order to JSON, applying the given field overrides."""
    return json.dumps(VALID_ORDER | overrides)


def deployed_model() -> list[dict]:
    """Return the rows of a logistic model whose probabilities cover all three risk levels."""
    categories = {
        "price_category": ["high", "low", "medium"],
        "state_clean": ["Élvarra", "Korvath"],
    }
    return [
        {
            "feature": name,
            "feature_index": index,
            "mean_value": 0.5,
            "scale_value": 400.0 if "price" in name or "charges" in name else 20.0,
            "coefficient": (index % 7 - 3) / 2 - 0.25 * (name == "intercept"),
            "categories": categories.get(name),
        }
        for index, name in enumerate([*MODEL_INPUTS, "intercept"])
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables to a data directory and return its path."""
    return write_tables(
        data_dir,
        order_lines=_order_lines(),
        shipments=_shipments(),
        consignments=_consignments(),
        csv_files=_csv_files(),
        score_requests=_score_requests(),
        deployed_model=deployed_model(),
        training_runs=_training_runs(),
        holdout_scores=_holdout_scores(),
        postal_districts=[
            {"pin_prefix": str(100 + index), "city": city, "state": "Korvath"}
            for index, city in enumerate(
                ["Tan", "Tanpur", "St. Ode (East)", "Élmora", "Tor|Vik"]
            )
        ],
    )


def _generate_rows(num_rows: int, **column_values: list) -> list[dict]:
    """Generate rows by cycling through each column's values independently."""
    rows = zip(*map(cycle, column_values.values()), strict=False)
    return [
        dict(zip(column_values, row, strict=True)) for row in islice(rows, num_rows)
    ]


def _order_lines() -> list[dict]:
    rows = _generate_rows(
        150,
        order_date=DATES,
        product_name=PRODUCTS,
        reason_for_credit_entry=PRODUCTS[::-1],
        quantity=[1, 0, 3, None, 2],
        supplier_listed_price=PRICES,
    )
    lines = [
        order_line(f"{index % 140}_1", **values) for index, values in enumerate(rows)
    ]
    return [
        *lines,
        *lines[:3],
        *map(order_line, [None, " 1_1", "", "just in time", "too late"]),
    ]


def _shipments() -> list[dict]:
    rows = _generate_rows(
        170,
        order_date=DATES[::-1],
        order_status=STATUSES,
        state=STATES,
        pin=PINS,
        price=PRICES,
        list_price=[300.0, 0.0, NAN, 1200.0, None, -10.0, 450.0],
        shipping_charges_total=[0.0, 50.0, 50.0, NAN, 5000.0, 60.0, 55.0, 0.0, 45.0],
        loaded_at=[LOADED_AT + timedelta(days=days) for days in (0, 130, -70)],
    )
    reports = [
        shipment(f"{index % 135}_1", **values) for index, values in enumerate(rows)
    ]
    return [
        *reports,
        *reports[:2],
        shipment(None),
        shipment(""),
        shipment("just in time", loaded_at=LOADED_AT + timedelta(days=90)),
        shipment("too late", loaded_at=LOADED_AT + timedelta(days=90, microseconds=1)),
    ]


def _consignments() -> list[dict]:
    addresses = [
        *(
            "12/3 Mill ROAD, Green Colony, near the well, TANPUR 110001",
            "B12",
            "12B",
            "_12",
            "",
        ),
        *(
            "garden",
            "1100012",
            "pin:110001.",
            "St. Ode (East)",
            "StX Ode East",
            "ÉLMORA\n४५",
        ),
        *("Vik", None),
    ]
    return _generate_rows(
        90,
        consignment_no=["K2", "K1", None, "K1", "k0", "K3", "K1"],
        sender_pincode=PINS[::-1],
        receiver_pincode=PINS,
        receiver_state=STATES[:-2],
        receiver_address=addresses,
        sender_date=DATES[:7],
        receive_date=DATES,
        payment_mode=["Cash", None, "cash", ""],
        price=PRICES,
        failed=[True, False, None],
    )


def _csv_files() -> list[dict]:
    orders_csv = (
        "\ufeff\r\n"
        " Sub Order No ,QUANTITY,Product Name,Order Date,Supplier Listed Price (Net),Gift\r\n"
        'n1,2.00,"A ""big"", mug",2025-01-04, 12.5 ,yes\r\n'
        '\r\nn2,2.5,"two\r\nlines",2025-01-05,"1,250"\r\n'
        "n3,1,Mug,2025-01-06,1e3,no,surplus\r\n"
        'n3,+1,Mug,"2025-01-06",-0.5,\r\n'
        'n4,"NA", back\\slash ,2025-01-06,5.,\r\n'
        "n5,1,Mug,2025-01-06,1,,\r\n"
        '""\r\n'
        " "
    )
    shipments_csv = (
        '\ufeff"pin",sub_order_num,order_status,state,price,list_price,shipping_charges_total\n'
        "001234,n1,rto,korvath,450,400,50\n"
        "999999,n2,Delivered,Nowhere,100,100,0\n"
        "110001,n3,,Korvath,300,300,0\n"
        "110001,n3,Shipped,élvarra,150,300,0\n"
        "None,n4,Exchange,N/A,tbd\n"
    )
    files = [
        ("orders", "a.csv", 1, None),
        ("orders", "a.csv", 2, orders_csv),
        ("orders", "a.csv", 2, orders_csv),
        ("orders", "a.csv", 3, "sub_order_no,quantity,order_date\nn1,7,2025-01-31"),
        ("orders", "A.csv", 3, "sub_order_no\n"),
        ("shipments", "a.csv", 2, shipments_csv),
        ("shipments", "empty.csv", 4, ""),
        (
            "trips",
            "t1.csv",
            1,
            "Trip  No,Km.,Late,Note,Big\n1, 2 ,TRUE,,1234567890123456789\n",
        ),
        (
            "trips",
            "t2.csv",
            5,
            "Km.,Trip  No,Late,Mixed\n2.5e1,-7, false ,1\n3,8,,true\n",
        ),
        ("consignments", "c.csv", 5, None),
    ]
    return [
        {
            "file_id": 100 - index,
            "feed": feed,
            "file_name": name,
            "listed_at": datetime(2025, 2, day, 12),
            "content": content,
        }
        for index, (feed, name, day, content) in enumerate(files)
    ]


def _score_requests() -> list[dict]:
    bodies = [
        request_body(),
        f' [{request_body(final_price=900)}, 5, null, "text", [], {{}}, {request_body(month=13)}] ',
        request_body(
            month=2.0,
            quantity="3",
            is_metro=True,
            list_price="2500.50",
            has_state=False,
        ),
        request_body(
            month=2.5,
            quantity="2.0",
            list_price="1e3",
            final_price=" 1",
            is_metro="true",
        ),
        request_body(
            pin_order_count=10**19, state_order_count=1e15, discount_amount=-0.5
        ),
        request_body(
            state_clean=5, price_category=None, quantity=[1], list_price={"a": 1}
        ),
        request_body(state_clean="korvath"),
        request_body(
            state_clean="Élvarra", extra={"month": 99}, list_price=1e3, discount_pct=100
        ),
        request_body(
            list_price="NaN", final_price="Infinity", pin_rto_rate=1.0001, quantity=0
        ),
        json.dumps([request_body()]),
        request_body().replace('"month"', '"Month"'),
        *(
            request_body()[:-9],
            request_body().replace('"', "'"),
            request_body() + " junk",
        ),
        *(
            request_body() * 2,
            f"{request_body()},{request_body()}",
            "[]",
            "[[]]",
            "",
            "7",
            "null",
        ),
        *('"text"', None),
    ]
    # The timestamps include an hour that falls in the DST gap of some time zones.
    requests = [
        {
            "request_id": index,
            "received_at": datetime(2025, 3, 9, index % 4, 30),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    return [*requests, *requests[:2], requests[-1]]


def _training_runs() -> list[dict]:
    runs = [
        *((1, 1, 9, "FINISHED"), (2, 1, 8, "FINISHED"), (3, 1, 7, "FAILED")),
        *((4, 2, 7, "FINISHED"), (5, 2, 7, "FINISHED")),
        *((6, 3, 7, "FINISHED"), (7, 3, 7, "finished")),
    ]
    return [
        {
            "run_id": run_id,
            "session_id": session_id,
            "model_name": f"model {run_id}",
            "started_at": datetime(2023, 11, 1, hour),
            "status": status,
            "params": "{}",
        }
        for run_id, session_id, hour, status in runs
    ]


def _holdout_scores() -> list[dict]:
    tied = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.0), (1, 1.0), (1, 0.5)]
    invalid = [(None, 0.4), (2, 0.4), (1, None), (0, NAN), (1, 1.5), (0, -0.1)]
    runs = {
        1: tied + invalid,
        2: tied,
        4: [(0, 0.2), (0, 0.7)],
        5: [(1, 0.3)],
        6: invalid,
    }
    runs |= {7: tied[:3], 99: tied}
    return [
        {"run_id": run_id, "is_rto": label, "probability": probability}
        for run_id, scores in runs.items()
        for label, probability in scores
    ]
