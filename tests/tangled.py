"""Randomly generated input tables for tests.

Values are drawn from low-cardinality pools, so nulls, duplicates, ties, cycles, dangling references
and names that differ only in case occur together far more often than in real data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

SCHEMAS = ["S1", "S2", "s1 ", ""]
TABLE_COLUMNS = {
    "CUSTOMERS": [
        "CUSTOMER_NO",
        "NAME",
        "SEGMENT",
        "BALANCE",
        "NATION_CODE",
        "PARENT_NO",
    ],
    "ACCOUNTS": ["ACCOUNT_ID", "SAME_AS", "FULL_NAME", "EMAIL"],
    "ORDERS": ["ORDER_NO", "BILL_TO", "SHIP_TO", "ORDER_DATE", "AMOUNT", "STATUS"],
    "ORDER_LINES": ["ORDER_NO", "LINE_NO", "PRODUCT_NO"],
    "RETURNS": ["RETURN_NO", "ORDER_NO", "LINE_NO"],
    "PRODUCTS": ["PRODUCT_NO"],
    "NATIONS": ["NATION_CODE", "NATION_NAME"],
    "VWAP": ["P"],
    "vw.ß 'x'": ["a,b", "a", " A", ""],
}
ENTITY_LABELS = [
    "Customer",
    "customer",
    "Order",
    "Order Line",
    "Order-Line",
    "Straße",
    "STRASSE",
    "😀",
    "",
]
CUTOFF = datetime(2024, 7, 1)
TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59),
    datetime(2023, 2, 1),
    datetime(2023, 2, 1, microsecond=1),
    datetime(2024, 3, 5, 2, 30),
    datetime(2024, 3, 5, 2, 31),
    datetime(2024, 3, 5, 2, 32),
    CUTOFF - timedelta(microseconds=1),
    CUTOFF,
    CUTOFF + timedelta(seconds=1),
    datetime(2024, 9, 9),
    datetime(2025, 1, 1),
    datetime(2025, 1, 2),
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = _FixtureRandom(seed)
    objects = _generate_objects(rng)
    associations = _generate_associations(rng, objects)
    return {
        **_generate_inventories(rng),
        "catalog_objects": objects,
        "catalog_associations": associations,
        "transform_ends": _generate_transform_ends(rng, objects, associations),
        "catalog_patches": _generate_patches(rng, objects),
        "config_downloads": _generate_downloads(rng),
        "stage_records": _generate_stage_records(rng),
        "fact_nation_orders": _generate_fact_rows(rng),
        "question_log": _generate_questions(rng),
        **_generate_typed_tables(rng),
    }


class _FixtureRandom(Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def some(self, values, fraction):
        return [value for value in values if self.random() < fraction]

    def with_repeats(self, rows):
        rows = rows + self.some(rows, 0.15)
        self.shuffle(rows)
        return rows


def _generate_inventories(rng: _FixtureRandom) -> dict[str, list]:
    tables = [
        (schema, name) for schema in [*SCHEMAS, "UNLISTED"] for name in TABLE_COLUMNS
    ]
    columns = [
        (*table, name, n)
        for table in tables
        for n, name in enumerate(TABLE_COLUMNS[table[1]], start=1)
    ]
    load_config = [
        ("S1", "FULL"),
        ("S1", "DELTA"),
        ("S2", "full"),
        ("", "FULL"),
        ("BARE", None),
        (None, "CDC"),
    ]
    rules = [
        (
            rng.pick(*SCHEMAS, "DRAFTS", None),
            rng.pick(*TABLE_COLUMNS, "NONE", None),
            rng.pick(1, 1, 0, 2, None),
        )
        for _ in range(60)
    ]
    return {
        "load_config": load_config + load_config[-2:],
        "business_rules": rng.with_repeats(rules),
        "info_tables": rng.with_repeats(rng.some(tables, 0.85)),
        "info_columns": rng.with_repeats(rng.some(columns, 0.95)),
    }


def _generate_objects(rng: _FixtureRandom) -> list[dict]:
    objects = []

    def add_object(model_id: str, path: list[str], parent_id: str | None) -> str:
        object_id = f"{rng.getrandbits(32):08x}"
        bad_parent_ids = (None, "dangling", objects[-1]["id"] if objects else None)
        objects.append(
            {
                "id": object_id,
                "model_id": model_id,
                "object_path": path,
                "object_type": ("Collection", "UmlClass", "UmlAttribute")[
                    len(path) - 1
                ],
                "label": rng.mostly(path[-1], None, path[-1].lower()),
                "description": rng.pick(
                    None, "", "Stage table", 'two\nlines, "quoted" \\ é\x1f'
                ),
                "parent_id": rng.mostly(parent_id, *bad_parent_ids),
                "in_collection": (
                    rng.mostly(parent_id, *bad_parent_ids) if len(path) == 2 else None
                ),
                "ordinal": rng.pick(1, 2, 3, None),
                "identifying": rng.pick(True, True, False, False, None),
                "status": rng.mostly("WORKING", "FINAL", None),
                "public_state": rng.mostly("DRAFT", None),
                "tenant_id": rng.mostly("tenant-1", "other"),
            }
        )
        return object_id

    business_entities = dict.fromkeys(ENTITY_LABELS, ["number", "name", "code"])
    models = [
        ("src", SCHEMAS[:3], TABLE_COLUMNS),
        ("rpt", SCHEMAS[1:], TABLE_COLUMNS),
        ("biz", ["A", "B"], business_entities),
    ]
    for model_id, schemas, table_columns in [
        *models,
        ("sandbox", ["A"], business_entities),
        ("src", ["GONE"], {"T": ["C"]}),
    ]:
        for schema in schemas:
            collection_id = add_object(model_id, [schema], None)
            for name in rng.some(table_columns, 0.85):
                classifier_id = add_object(model_id, [schema, name], collection_id)
                for column in rng.some(table_columns[name], 0.9):
                    add_object(model_id, [schema, name, column], classifier_id)
    return objects


def _ids(objects: list[dict], depth: int, *model_ids: str) -> list[str]:
    return [
        o["id"]
        for o in objects
        if len(o["object_path"]) == depth and o["model_id"] in model_ids
    ]


def _generate_associations(rng: _FixtureRandom, objects: list[dict]) -> list[tuple]:
    def pick_endpoint() -> str | None:
        return rng.mostly(
            rng.choice(_ids(objects, 2, "biz")), None, rng.choice(objects)["id"]
        )

    names = ("billed to", "Billed To", "billed_to", "gehört zu", "", None)
    associations = [
        (
            f"r{n}",
            rng.mostly("biz", "sandbox"),
            rng.mostly("Relationship", "Other"),
            name,
            pick_endpoint(),
            pick_endpoint(),
        )
        for n, name in enumerate(rng.choices(names, k=24))
    ]
    # The "dangling" range ID has no object, but orphaned key attributes still reference it as their parent.
    return [
        *associations,
        *(
            (f"lost{n}", "biz", "Relationship", "was", pick_endpoint(), "dangling")
            for n in range(3)
        ),
    ]


def _generate_transform_ends(
    rng: _FixtureRandom, objects: list[dict], associations: list[tuple]
) -> list[tuple]:
    source_ids, business_ids, report_ids = (
        _ids(objects, 3, model_id) for model_id in ("src", "biz", "rpt")
    )
    all_ids = [o["id"] for o in objects] + [a[0] for a in associations]
    flows = [(source_ids, business_ids)] * 110 + [
        (source_ids, [a[0] for a in associations])
    ] * 70
    flows += (
        [(business_ids, report_ids)] * 12
        + [(report_ids, report_ids)] * 18
        + [(all_ids, all_ids)] * 10
    )
    endpoints = [
        (f"t{n}", side, rng.mostly(rng.choice(pool), None, "dangling"))
        for n, pools in enumerate(flows)
        for side, pool in zip(("FROM", "TO"), pools)
        for _ in range(rng.pick(1, 1, 1, 1, 2, 3, 0))
    ]
    return rng.with_repeats(endpoints)


def _generate_patches(rng: _FixtureRandom, objects: list[dict]) -> list[tuple]:
    object_keys = [(o["model_id"], o["object_path"]) for o in rng.sample(objects, 12)]
    object_keys += [("new", ["x"]), ("src", ["", ""]), ("src", ["x", "y", "z"])]
    malformed_keys = [
        (None, ["x"]),
        ("src", None),
        ("src", []),
        ("src", ["x", None]),
        ("src", list("wxyz")),
    ]
    field_values = (
        ["a", "b", ""],
        ["", "Stage table"],
        [1, -2],
        [True, False],
        ["WORKING", "FINAL"],
    )
    patches = [
        (
            patch_id,
            rng.choice(TIMESTAMPS),
            *rng.mostly(rng.choice(object_keys), *malformed_keys),
            rng.pick(200, 200, 200, 201, 500, None),
            *(rng.pick(*values, None, None, None) for values in field_values),
        )
        for patch_id in range(160)
    ]
    return rng.with_repeats(patches)


def _generate_downloads(rng: _FixtureRandom) -> list[tuple]:
    keys = [
        "stage_table",
        "STAGE_TABLE",
        "Hub_Name",
        "sat_name",
        "link_name",
        "reference_hash_column",
        "é",
        "",
    ]
    values = ["x", "X", "", 'q"\n', None, 7, 1.5, True, [1, "a"], {"k": None}]

    def make_record() -> str:
        pairs = (
            f"{json.dumps(k)}: {json.dumps(rng.choice(values))}"
            for k in rng.choices(keys, k=4)
        )
        return rng.mostly("{" + ", ".join(pairs) + "}", "{}", '{"stage_table": "x"}')

    def make_body() -> str | None:
        valid_body = (
            " [" + ",\n".join(make_record() for _ in range(rng.randrange(5))) + "] "
        )
        invalid_bodies = [
            None,
            "",
            valid_body[:-3],
            valid_body + "x",
            valid_body + valid_body,
            "[null]",
            "[{}, 3]",
            "[[]]",
            make_record(),
        ]
        return rng.pick(valid_body, valid_body, rng.choice(invalid_bodies))

    tables = ("HUB_LOAD", "SATELLITE_LOAD", "LINK_LOAD", "OTHER")
    return [
        (
            n,
            rng.choice("abcdefg"),
            rng.choice(tables),
            rng.choice(TIMESTAMPS[:3]),
            status_code,
            make_body(),
        )
        for n, status_code in enumerate(rng.mostly(200, 500, None) for _ in range(130))
    ]


def _generate_stage_records(rng: _FixtureRandom) -> list[tuple]:
    customers = (
        [f"C{n}" for n in range(24)] + ["C0"] * 8 + ["c0", "C0 ", "", " ", "n/a"]
    )
    pools = dict.fromkeys(
        ("CUSTOMER_NO", "PARENT_NO", "ACCOUNT_ID", "BILL_TO"), customers
    ) | {
        "SAME_AS": customers + [None] * 90,
        "SHIP_TO": [*customers, "STRANGER"],
        "ORDER_NO": [f"O{n}" for n in range(50)] + ["O0"] * 15,
        "RETURN_NO": [f"R{n}" for n in range(25)],
        "PRODUCT_NO": [f"P{n}" for n in range(20)],
        "NATION_CODE": ["N1", "N2", "N3", "N4", ""],
        "ORDER_DATE": ["2024-02-29", "2023-01-01"] * 9
        + ["2023-02-29", "2024-2-9", "2024-02-29\n", " 2024-02-29", "0000-01-01"],
        "AMOUNT": ["1", "-2.5", "10.25", "9999999999999999.99"] * 5
        + ["1.", "1.234", "+1", "1\n", "١", "1e3"],
    }

    unchanged_values = {
        "NAME": "a",
        "SEGMENT": None,
        "BALANCE": "",
        "ORDER_DATE": "2023-01-01",
        "AMOUNT": "1",
    }

    def pick_value(key: str) -> str | None:
        return rng.mostly(rng.choice(pools.get(key, ["a", "a", "a", "A", ""])), None)

    def make_record(record_id: int) -> tuple:
        table_name = rng.pick(*TABLE_COLUMNS, *["CUSTOMERS", "ORDERS"] * 4)
        overrides = unchanged_values if rng.random() < 0.6 else {}
        fields = [
            (key, overrides.get(key, pick_value(key)))
            for key in TABLE_COLUMNS[table_name]
        ]
        payload = rng.mostly(fields, None, [], [*fields, ("EXTRA", None)], fields[:-1])
        load_ts = rng.choice(TIMESTAMPS)
        delay = rng.pick(0, 0.5, -0.5, 86400, 86400.000001, 86400 * 400, -86400 * 100)
        schema = rng.pick("S1", "S1", "S1", *SCHEMAS)
        return (
            record_id,
            schema,
            table_name,
            load_ts,
            load_ts + timedelta(seconds=delay),
            payload,
        )

    return rng.with_repeats([make_record(record_id) for record_id in range(1100)])


def _generate_fact_rows(rng: _FixtureRandom) -> list[tuple]:
    days = [
        date(2019, 2, 14),
        date(2019, 2, 15),
        date(2024, 11, 15),
        date(2024, 11, 16),
        None,
    ]
    days += [date(2022, 12, 20) + timedelta(days=n) for n in (0, 27, 28, 365, 380)]
    nations = [
        "Vebenenia",
        "VEBENENIA",
        "L'Ovara",
        "Papake Isles",
        "x' OR '1'='1",
        "Ａ",
        "😀",
        "",
        None,
    ]
    amounts = [None, *map(Decimal, ("0", "5", "-5", "5", "0.01"))]
    rows = [
        (
            day,
            rng.choice(nations),
            rng.choice(amounts),
            datetime.combine(day or CUTOFF, CUTOFF.time()) + delay,
        )
        for day in rng.choices(days, k=220)
        for delay in [timedelta(hours=rng.pick(-1, 47, 48))]
    ]
    return rng.with_repeats(
        [*rows, (date(2021, 6, 1), "Vebenenia", Decimal("9999999999999999.99"), CUTOFF)]
    )


def _generate_questions(rng: _FixtureRandom) -> list[dict]:
    def make_prompt() -> str:
        parts = [
            "yearly",
            rng.pick("revenue", "revenue", "Sales", "income", "profit"),
            "per",
        ]
        parts.append(rng.mostly("nation", "country", "NATION", "nation please"))
        return rng.mostly(" ", "\t,", " ", "-").join(parts) + rng.pick("", "", "?!\r\n")

    return [
        {
            "question_id": n,
            "asked_at": rng.choice(TIMESTAMPS),
            "prompt": rng.mostly(make_prompt(), ""),
        }
        for n in range(60)
    ]


def _generate_typed_tables(rng: _FixtureRandom) -> dict[str, list]:
    prices = [
        1.005,
        -1.005,
        2.675,
        0.1 + 0.2,
        12345678.125,
        9.5e15,
        1e16,
        float("nan"),
        float("inf"),
        None,
    ]
    return {
        "nation": [(0, "Zero", 0), (1, "One", 0), (2, "One", 1), (3, None, 1)],
        "customer": [
            (key, "name", rng.pick(0, 1, 2, 3, 9, None), 1.5, None) for key in range(14)
        ],
        "orders": [
            (
                key,
                rng.pick(*range(15), None),
                "O",
                rng.choice(prices),
                rng.pick(*TIMESTAMPS, None),
                "1",
            )
            for key in range(150)
        ],
        "lineitem": [
            (
                rng.randrange(100, 170),
                1,
                rng.choice(prices),
                rng.pick(*TIMESTAMPS, None),
            )
            for _ in range(200)
        ],
    }
