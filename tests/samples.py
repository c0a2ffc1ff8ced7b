"""Small test tables. All customers, orders and malformed lines are synthetic."""

import gzip
import io
import json
import random
import tarfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ablens.sources.schemas import RECEIVED_ORDER_SCHEMA, TABLE_SCHEMAS


def make_order(
    order_id, customer_id, timestamp, amount=10.0, *, received=0, **overrides
):
    """Build an order record; ``received`` is in hours since the start of 2024."""
    return {
        **dict.fromkeys(RECEIVED_ORDER_SCHEMA.names),
        "order_id": order_id,
        "customer_id": customer_id,
        "order_created_at": timestamp,
        "order_total_amount": amount,
        "received_at": datetime(2024, 1, 1) + timedelta(hours=received),
        **overrides,
    }


def make_assignments(**arms):
    """Build assignment rows from a list of customer IDs per arm."""
    return [
        {"customer_id": customer, "is_target": arm}
        for arm, customers in arms.items()
        for customer in customers
    ]


def make_line_rows(lines, first_id=1):
    """Build rows for a raw line table, numbered from ``first_id``."""
    return [
        {
            "line_id": line_id,
            "file_name": "orders.json.gz",
            "line_no": line_id,
            "line_text": text,
        }
        for line_id, text in enumerate(lines, first_id)
    ]


def make_tar_gz(files):
    """Return tar.gz bytes for a name-to-text mapping, preserving its order. A None value creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, text in files.items():
            member, content = tarfile.TarInfo(name), (text or "").encode()
            member.type, member.size = (
                tarfile.DIRTYPE if text is None else tarfile.REGTYPE
            ), len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def write_gzip(path, lines):
    """Write the lines to a gzip-compressed text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join(lines).encode()))


def write_parquet(path, table_name, records):
    """Write the records to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder, **tables):
    """Write every table (empty by default), splitting larger ones into three files to get multiple partitions."""
    for name in TABLE_SCHEMAS:
        records = tables.get(name, [])
        num_parts = 3 if len(records) > 20 else 1
        for part in range(num_parts):
            write_parquet(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                records[part::num_parts],
            )
    return str(folder)


def make_edge_case_tables(seed=1):
    """Generate tables with frequent edge cases: nulls, duplicates, ties, hot keys and a third arm."""
    rng = random.Random(seed)
    customers = [f"c{i:02}" for i in range(40)] + ["", "C01", "ç", "😀", "\uffee"]
    merchants = [f"m{i}" for i in range(6)]

    def pick_or_null(*values):
        return rng.choice([*values, None])

    def random_order():
        return make_order(
            pick_or_null("hot", "hot", *[f"o{rng.randrange(250)}"] * 8),
            pick_or_null(
                "guest", "guest", "guest", "stranger", *[rng.choice(customers)] * 6
            ),
            _random_timestamp_string(rng),
            pick_or_null(
                0.0,
                -0.5,
                99.5,
                100.0,
                20.05,
                5000.0 * rng.randrange(2),
                *[rng.randrange(9000) / 100] * 9,
            ),
            received=rng.randrange(0, 2000, 100),
            merchant_id=pick_or_null("unknown", "m0", "m0", *merchants),
            origin_platform=pick_or_null(
                "IOS", "IOS ", "ios", "ANDROID", "ANDROID", ""
            ),
            delivery_address_district=pick_or_null(
                "CENTRO",
                "CENTRO",
                " centro",
                "SÃO JOSÉ",
                "SA\u0303O  JOSE\u0301",
                "são\u00a0josé ",
                "",
                " ",
                'VILA, "fundos"\nbloco 2\\b',
                "#1",
                "line\r\nbreak",
                "😀",
                "\uffee",
                "NORTE",
                "SUL",
                "\\",
            ),
            delivery_address_city=pick_or_null("A", "B"),
            basket=pick_or_null(
                [],
                [None],
                [
                    {
                        "dish": pick_or_null("soup", "pie"),
                        "quantity": pick_or_null(1, 2),
                        "unit_price": pick_or_null(4.5),
                    }
                ],
            ),
        )

    records = [random_order() for _ in range(400)]
    records += [
        make_order("copied", "c01", "2024-01-05T01:00:00.000Z", 20.05)
    ] * 60 + rng.sample(records, 20)
    rng.shuffle(records)
    lines = [
        json.dumps({**random_order(), "received_at": None, "tip": pick_or_null(1, 2.5)})
        for _ in range(60)
    ]
    return {
        "food_orders": records,
        "ab_assignments": [
            *make_assignments(target=["guest", "c01"], control=["guest", "never"]),
            *[
                {
                    "customer_id": pick_or_null(*customers),
                    "is_target": pick_or_null(*["target", "control"] * 3, "Target"),
                }
                for _ in range(70)
            ],
        ],
        "consumers": [
            {
                "customer_id": pick_or_null(*customers),
                "customer_name": pick_or_null("Ana", ' "Zé", Jr '),
                "created_at": pick_or_null(
                    *[datetime(year, 12, 31, 23, 30) for year in (2019, 2021, 2023)]
                ),
                "active": pick_or_null(True, True, False),
                "home_city": pick_or_null("A", "A", "B", "Á", ""),
                "phone_key": pick_or_null("", *[f"k{rng.randrange(90)}"] * 3),
                "device_key": pick_or_null("kiosk", *[f"k{rng.randrange(90)}"] * 6),
            }
            for _ in range(60)
        ],
        "restaurants": [
            {
                "id": pick_or_null(*merchants),
                "restaurant_name": pick_or_null("Casa", "casa", "Ático"),
                "cuisine": pick_or_null("pizza", "grill"),
                "price_range": pick_or_null(1, 5),
                "minimum_order_value": pick_or_null(0.0, 25.0),
            }
            for _ in range(12)
        ],
        "order_json_lines": make_line_rows(
            [
                *lines,
                "",
                " \t",
                "504",
                "null",
                "[]",
                "{}",
                lines[0][:40],
                lines[1] + lines[2],
                f"[{lines[3]}]",
            ]
            + [
                '{"order_id":"o1","order_total_amount":"12.5"}',
                '{"order_id":"o2","basket":"soup","big":1e30}',
            ]
        ),
        "consumer_csv_lines": make_line_rows(
            [
                "active,customer_id,note,home_city",
                "",
                "true",
                'TRUE,c01,,"A, ""B"""',
                'true,c01,"x,y","A, ""B""",more',
            ]
            + [
                f"{pick_or_null('true', 'False')},{rng.choice(customers[:9] + ['new'])}"
                for _ in range(40)
            ]
        ),
        "assignment_archives": [
            {
                "archive_name": "a",
                "archive_bytes": make_tar_gz(
                    {"a.csv": "customer_id,is_target\nc01,target\n,\n"}
                ),
            },
            {"archive_name": "b", "archive_bytes": b"no archive"},
        ],
    }


def _random_timestamp_string(rng):
    if rng.random() < 0.1:
        return rng.choice(
            [
                None,
                "",
                "2024-02-30T12:00:00.000Z",
                "31/01/2024 19:05",
                "2024-01-05 01:00:00",
            ]
        )
    # Cover the year boundary, the leap day and New York's spring DST transition.
    day = rng.choice(
        [
            datetime(2023, 12, 31),
            datetime(2024, 2, 29),
            datetime(2024, 3, 10),
            datetime(2024, 1, 5),
        ]
    )
    minutes = rng.choice(
        [0, 0, 30, 61, 150, 1430, 1440, rng.randrange(-20_000, 20_000)]
    )
    timestamp = day + timedelta(minutes=minutes, seconds=rng.choice([0, 0, 0, 1]))
    return timestamp.isoformat() + rng.choice(
        [".000Z", ".000Z", ".001Z", "Z", "", ".5-03:00", "+05:30"]
    )
