"""Small synthetic shop datasets covering the edge cases their schemas allow.

The malformed CSV lines and request strings below are also synthetic.
"""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG, TEXT = pa.int64(), pa.string()
_FACTOR_FIELDS = {"factors": pa.list_(pa.float64()), "bias": pa.float64()}
SCHEMAS = {
    "visitor_events": dict(
        ts_ms=LONG, visitorid=LONG, event=TEXT, itemid=LONG, transactionid=LONG
    ),
    "event_lines": dict(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "item_properties": dict(ts_ms=LONG, itemid=LONG, property=TEXT, prop_value=TEXT),
    "target_visitors": dict(visitorid=LONG, campaign=TEXT),
    "served_lists": dict(
        line_no=LONG, visitorid=LONG, **{f"item_{n}": LONG for n in range(100)}
    ),
    "lookup_requests": dict(request_id=LONG, ts_ms=LONG, visitor_text=TEXT),
    "visitor_factors": dict(visitorid=LONG, **_FACTOR_FIELDS),
    "item_factors": dict(itemid=LONG, **_FACTOR_FIELDS),
    "category_factors": dict(category=TEXT, **_FACTOR_FIELDS),
}

JULY_30_MS = 1_438_214_400_000
EDGE_CASE_TIMESTAMPS = [
    -5,
    0,
    1441065599999,
    1441065600000,
    1443657600000,
    1443657600001,
]
UNKNOWN_EVENT_TYPES = ["View", "", "view ", "é", "😀", "ｖ"]
EVENT_TYPES = ["view"] * 5 + ["addtocart", "transaction"] * 3 + UNKNOWN_EVENT_TYPES
CATEGORIES = ["7", "07", "7 ", "", "unknown", "12", "😀", "ｚ"]
MALFORMED_LINES = [
    "",
    "\r",
    "\r\r",
    "timestamp,visitorid,event,itemid,transactionid",
    "timestamp,visitorid,event,itemid,transactionid\r",
    '"timestamp",visitorid,event,itemid,transactionid',
    "1,2,view,3",
    "1,2,view,3,,",
    "1,2,view,3,4,5,6,7",
    "1;2;view;3;",
    '"1","2","view","3",""',
    '1,2,""view"",3,',
    '1,2,",3,',
    '1,2,"",3,',
    '1,2,"a,b",3,',
    '1,2,"line\nbreak",3,',
    '""1"",2,view,3,',
    "1\n,2,view,3,",
    "1,2,view,3,4\n",
    "1,2,view,3,4\r\r",
    "1,2,view,3, ",
    "+1,2,view,3,",
    "1, 2,view,3,",
    "1,2,view,３,",
    "1,2,view,3,-4",
    "001,002,$1\\,003,004\r",
    f"{'9' * 18},2,view,3,",
    f"{'0' * 18}1,2,view,3,",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> str:
    """Write rows as one Parquet file with the named table's schema, and return its path."""
    schema = pa.schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_shop_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all shop tables, creating empty ones for any that are not provided."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(
    seed: int = 0, num_events: int = 900
) -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties and hot keys that hold a third of the rows."""
    rng = random.Random(seed)
    visitors = [-3, 0, 2**62, *range(1, 60)]
    items = [2**40, -1, 0, *range(1, 130)]
    base_timestamps = [JULY_30_MS + rng.randrange(400_000_000) for _ in range(300)]

    def skewed_choice(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        with_nulls = [
            tuple(None if rng.random() < 0.02 else value for value in row)
            for row in rows
        ]
        return rng.sample(
            with_nulls + rng.choices(with_nulls, k=len(rows) // 8), k=len(rows) * 9 // 8
        )

    def make_factor_rows(keys: list) -> list[tuple]:
        # Use a few vectors in multiples of 0.25 so scores are exact in any engine and often tie.
        vectors = [[0.0] * 11] + [
            [rng.randint(-6, 6) / 4 for _ in range(11)] for _ in range(40)
        ]
        return [
            (key, v[:10], v[10])
            for key in keys
            if rng.random() < 0.9
            for v in [skewed_choice(vectors)]
        ]

    timestamps = base_timestamps + EDGE_CASE_TIMESTAMPS
    events = [
        (
            skewed_choice(timestamps),
            skewed_choice(visitors),
            rng.choice(EVENT_TYPES),
            skewed_choice(items),
            skewed_choice(range(25)),
        )
        for _ in range(num_events)
    ]
    chained_baskets = [
        (base_timestamps[1], 5, "transaction", 40 + n // 2 + offset, 100 + n)
        for n, offset in product(range(24), (0, 1))
    ]
    repeated_baskets = [
        (base_timestamps[2], 6, "transaction", *purchase)
        for purchase in product(items[:6], (0, 98, 99))
    ]
    duplicate_views = [(sorted(base_timestamps)[-20], 7, "view", 9, None)] * (
        num_events // 6
    )
    properties = [
        (
            rng.choice(timestamps),
            skewed_choice(items[:110] + [500, 501]),
            name,
            skewed_choice(CATEGORIES),
        )
        for name in rng.choices(
            ["categoryid", "CategoryID", "price"], [6, 1, 2], k=num_events // 2
        )
    ]
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in events[:40]
    ]
    lines += [f"{rng.choice(timestamps)},{n % 5},view,{n % 7}," for n in range(60)]
    lines = lines * 2 + MALFORMED_LINES
    item_lists = [
        [rng.choice([None, 900, *items]) for _ in range(100)] for _ in range(12)
    ]
    item_lists += [[None] * 100, items[:100], items[:3] + [None] * 97]
    visitor_texts = [
        *map(str, visitors),
        None,
        "",
        " 1",
        "01",
        "+1",
        "１",
        "visitorid",
        "9" * 30,
        "-0",
    ]
    requests = [
        (n, skewed_choice(timestamps), skewed_choice(visitor_texts))
        for n in range(num_events // 3)
    ]
    return {
        "visitor_events": add_nulls_and_duplicates(events)
        + chained_baskets
        + repeated_baskets
        + duplicate_views,
        "event_lines": [
            (skewed_choice(["a", "b", "c"]), n, line) for n, line in enumerate(lines)
        ],
        "item_properties": add_nulls_and_duplicates(properties),
        "target_visitors": add_nulls_and_duplicates(
            [(skewed_choice([*visitors, 777]), "spring") for _ in range(50)]
        ),
        "served_lists": [
            (n, skewed_choice([*visitors, None]), *rng.choice(item_lists))
            for n in range(70, 0, -1)
        ],
        "lookup_requests": requests + requests[::3],
        "visitor_factors": make_factor_rows([*visitors, 777]),
        "item_factors": make_factor_rows([*items, 900]),
        "category_factors": make_factor_rows(CATEGORIES),
    }


def make_clustered_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build tables in which visitors mostly interact with items in their own category, ``id % 4``.

    Items 112 to 119 are cold-start items: they have a category but no events until after the
    training period.
    """
    rng = random.Random(seed)
    events = [
        (
            rng.randrange(10**9),
            visitor,
            rng.choice(["view"] * 5 + ["addtocart"]),
            item,
            None,
        )
        for visitor in range(200)
        for item in [*rng.choices(range(visitor % 4, 112, 4), k=12), rng.randrange(112)]
    ]
    return {
        "visitor_events": events
        + [(10**9, 500, "view", item, None) for item in range(112, 120)],
        "item_properties": [
            (0, item, "categoryid", f"c{item % 4}") for item in range(120)
        ],
        "target_visitors": [
            (visitor, "spring") for visitor in [*range(20), 3, None, 500, 999]
        ],
    }
