"""Small test feeds with a high proportion of edge cases. All names and rows are synthetic."""

import csv
import io
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.functions.keys import KEY_NAMESPACE
from tillstar.schemas import BRONZE, get_csv_columns
from tillstar.sources.deliveries import DELIVERIES
from tillstar.sources.feeds import FEEDS

TABLES = {**FEEDS, "deliveries": DELIVERIES}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_MISSING_VALUES = [None, "", "N/A", "nan"]
_OVERSIZED_TEXT = 'a "note", C:\\7\\ \r\nnext line \N{WRAPPED PRESENT} ' * 6
_NAMES = [
    f"{given} {family}"
    for given in ("Anna", "Émile", "Ben", "Зоя")
    for family in ("Weber", "Ito", "O'Hara", "Diaz", "Weiß", "Lund")
]
_TITLES = [
    f"{modifier} {noun}"
    for modifier in ("Steel", "Grün", "Mini")
    for noun in ("Lamp", "Chair", "Kettle", "Tent")
]


def write_feeds(
    output_dir: Path, feeds: dict[str, list[dict]], part: str = "part-0"
) -> str:
    """Write one Parquet part file to each of the six tables. Tables with no rows get an empty file."""
    for name, table in TABLES.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in table.stored_columns.items()
        )
        table_dir = output_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(feeds.get(name, []), schema),
            table_dir / f"{part}.parquet",
        )
    return str(output_dir)


def split_into_batches(
    feeds: dict[str, list[dict]], num_batches: int, seed: int = 0
) -> list[dict[str, list[dict]]]:
    """Randomly split feeds into batches, ignoring row order and arrival time."""
    rng = random.Random(seed)
    batches = [{name: [] for name in feeds} for _ in range(num_batches)]
    for name, table_rows in feeds.items():
        for row in table_rows:
            rng.choice(batches)[name].append(row)
    return batches


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate feeds with duplicates, ties, nulls, overflows, late rows and skew (one order has a third of the lines)."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_dirty(clean_value, *dirty_values):
        return (
            clean_value
            if rng.random() < 0.85
            else choice([*dirty_values, choice(_MISSING_VALUES)])
        )

    def random_id(limit: int) -> str | None:
        source_id = str(rng.randrange(limit))
        key = uuid.uuid5(uuid.UUID(KEY_NAMESPACE), source_id)
        return maybe_dirty(
            source_id,
            f"{source_id}.0",
            f"\t{source_id}\xa0",
            key.urn,
            f"{{{key.hex.upper()}}}",
            " ",
        )

    def perturb_name(text: str) -> str | None:
        first, last = text.split()
        return maybe_dirty(
            text,
            f"{last}  {first}".lower(),
            f"{last}, {first}",
            text[:-1],
            f" {text}x",
            " ",
            _OVERSIZED_TEXT,
        )

    def random_date() -> str | None:
        dt = datetime(2022, 11, 1) + timedelta(days=rng.randrange(790))
        formatted = choice(
            [f"{dt:%Y-%m-%d}", f"{dt:%d.%m.%Y} ", f"{dt.day}/{dt.month}/{dt.year}"]
        )
        return maybe_dirty(formatted, "31.02.2024", "5/3/24")

    def random_amount() -> str | None:
        dirty_amounts = [
            "12,50",
            "-$5",
            "0",
            "free",
            "1e8",
            "99999999.99",
            "-99999999",
            "1e-1",
        ]
        return maybe_dirty(choice(["5", "$5.00", "10", "2.675"]), *dirty_amounts)

    def random_city() -> str | None:
        return maybe_dirty(choice(["Ulm", "ULM ", "Port Gray"]), " ", _OVERSIZED_TEXT)

    def make_customer() -> list:
        return [
            random_id(34),
            perturb_name(choice(_NAMES)),
            random_city(),
            random_date(),
            maybe_dirty(choice(["b2b", " MEMBER"]), " "),
        ]

    def make_store() -> list:
        titles = ["depot north-west", "trader's hall", None, " "]
        regions = ["east", "NONE", " ", None]
        return [random_id(8), choice(titles), random_city(), choice(regions)]

    def make_product() -> list:
        return [
            random_id(14),
            perturb_name(choice(_TITLES)),
            maybe_dirty(choice(["home&garden", "3d PRINTING"]), " "),
            random_amount(),
        ]

    def make_order() -> list:
        statuses = ["open", " Cancelled", "canceled"]
        return [
            random_id(170),
            perturb_name(choice(_NAMES)),
            random_id(9),
            random_date(),
            maybe_dirty(choice(statuses)),
        ]

    def make_order_item() -> list:
        ids = [random_id(1_500), choice(["1", random_id(120), random_id(120)])]
        dirty_quantities = ["-2.9", "two", "0", "3e9", "2000000000", "60000"]
        return [
            *ids,
            perturb_name(choice(_TITLES)),
            maybe_dirty(choice("1123"), *dirty_quantities),
            random_amount(),
        ]

    feed_specs = {
        "customers": (45, make_customer),
        "stores": (12, make_store),
        "products": (22, make_product),
        "orders": (220, make_order),
        "order_items": (900, make_order_item),
    }

    def random_received_at() -> datetime:
        return datetime(2023, 12, 28, tzinfo=UTC) + timedelta(
            hours=6 * rng.randrange(28)
        )

    feeds = {
        name: [
            {
                "row_id": row_id,
                **dict(zip(BRONZE[name].columns, make_row(), strict=True)),
                "received_at": random_received_at(),
            }
            for row_id in rng.sample(range(2 * count), count)
        ]
        for name, (count, make_row) in feed_specs.items()
    }
    # Add a pop-up store that has orders on a single day and is inactive afterwards.
    pop_up_rows = {
        "stores": [["pop-up", "pop-up east", "Ulm", None]],
        "orders": [
            [f"pop-up {i}", "Ben Ito", "pop-up", "2024-06-01", "open"] for i in range(3)
        ],
    }
    for name, rows in pop_up_rows.items():
        for row_id, values in enumerate(rows, 10_000):
            feeds[name].append(
                {
                    **feeds[name][0],
                    "row_id": row_id,
                    **dict(zip(BRONZE[name].columns, values)),
                }
            )

    files = [
        (folder, name, text)
        for folder, exports in build_franchise_exports().items()
        for name, text in exports.items()
    ]
    files += [
        ("messy", f"{name}.csv", feed_to_csv(name, rows))
        for name, rows in feeds.items()
    ]
    feeds["deliveries"] = [
        {
            "file_id": file_id,
            "folder": folder,
            "file_name": name,
            "file_text": text,
            "received_at": random_received_at(),
        }
        for file_id, (folder, name, text) in enumerate(files)
    ]
    return feeds


def build_single_sale_feeds() -> dict[str, list[dict]]:
    """Build feeds with one valid row each."""
    values_by_feed = {
        "customers": ["1", "Anna Weber", "Ulm", "2020-01-01", "member"],
        "stores": ["1", "depot", "Ulm", "east"],
        "products": ["1", "Steel Lamp", "home", "1"],
        "orders": ["1", "Anna Weber", "1", "2023-01-01", "open"],
        "order_items": ["1", "1", "Steel Lamp", "1", "2"],
    }
    metadata = {"row_id": 0, "received_at": datetime(2023, 1, 1, tzinfo=UTC)}
    return {
        name: [metadata | dict(zip(BRONZE[name].columns, row, strict=True))]
        for name, row in values_by_feed.items()
    }


def feed_to_csv(name: str, rows: list[dict], line_terminator: str = "\r\n") -> str:
    """Serialize a feed to CSV with a header row, ordered by `row_id`."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(get_csv_columns(BRONZE[name]))
    for row in sorted(rows, key=lambda row: row["row_id"]):
        writer.writerow(row[column] for column in BRONZE[name].columns)
    return buffer.getvalue()


# Sample data small enough to compute every expected table and report by hand.
SAMPLE_EXPORT = {
    "customers.csv": """CustomerID,Name,City,Registration Date,Type
1,Anna Weber,Berlin,2023-01-10,retail
2.0,Ben Ito,Hamburg,15.02.2023, BUSINESS
3,Cara Diaz,,5/3/2023,b2b
1.0,Duplicate Row,Bonn,2023-06-01,retail
,No Key,Ulm,2023-06-02,retail
""",
    "stores.csv": """Store,Title,City,Region
S1,flagship store,Berlin,east
S2,outlet north-west,Hamburg,
""",
    "products.csv": """Product,Title,Category,Cost
P1,Desk Lamp,home&garden,$10.00
P2,Office Chair,FURNITURE,"$1,000.00"
P3,USB Cable,electronics,N/A
P4,Gift Card,other,0
""",
    "orders.csv": """Order,Customer Name,Store,Date,Status
O1,weber ANNA,S1,2024-01-15,Completed
O2,Anna Weber,S2,02.04.2024,CANCELLED
O3,Ben Ito,S1,29/02/2024,completed
O4,"Diaz, Cara",S1,2024-03-01,open
""",
    "order_items.csv": """Item,Order,Product,Qty,Price
I1,O1,lamp desk,2,$25.00
I2,O1,Office Chair,1,"$1,200.00"
I3,O1,Desk Lamp,two,25
I4,O2,USB Cable,2.9,2.675
I5,O2,Gift Card,1,
I6,O3,Desk Lamp,4,20
I7,O3,Unknown Thing,1,5
I8,O4,Office Chair,1,1100
I1,O4,Desk Lamp,9,99
""",
}


class ViolationCase(NamedTuple):
    """A line to append to a sample export file, the layer that fails, and the expected "table column problem"."""

    file_name: str
    line: str
    layer: str
    finding: str


VIOLATION_CASES = {
    "long name": ViolationCase(
        "customers.csv", f"9,{'x' * 101},,,", "bronze", "customers name too_long"
    ),
    "namesake": ViolationCase(
        "customers.csv", "9,Weber Anna,,,", "silver", "orders customer_id ambiguous"
    ),
    "unknown store": ViolationCase(
        "orders.csv", "O5,Ben Ito,S9,,", "silver", "orders store_id no_parent"
    ),
    "unknown order": ViolationCase(
        "order_items.csv",
        "I9,O9,Desk Lamp,1,1",
        "silver",
        "order_items order_id no_parent",
    ),
    "huge price": ViolationCase(
        "order_items.csv",
        "I9,O1,Desk Lamp,1,100000000",
        "silver",
        "order_items unit_price overflow",
    ),
    # The title is at the bronze length limit, but title-casing expands its first character into two.
    "grown title": ViolationCase(
        "stores.csv", f"S3,ß{'x' * 99},,west", "gold", "dim_store title too_long"
    ),
    "no order": ViolationCase(
        "order_items.csv", "I9,,Desk Lamp,1,1", "gold", "fact_sales order_id null"
    ),
    "huge revenue": ViolationCase(
        "order_items.csv",
        "I9,O1,Gift Card,1000000,10000000",
        "gold",
        "fact_sales revenue overflow",
    ),
}


def build_franchise_exports() -> dict[str, dict[str, str]]:
    """Return the sample export and its invalid, incomplete and edge-case variants, keyed by folder."""
    invalid_exports = {
        folder: {
            **SAMPLE_EXPORT,
            violation.file_name: SAMPLE_EXPORT[violation.file_name] + violation.line,
        }
        for folder, violation in VIOLATION_CASES.items()
    }
    malformed_stores_csv = '\N{ZERO WIDTH NO-BREAK SPACE}\n"Ti tle",Store,store,Store,x\rt,1,2,3,4,5\n\t\n,,7\n""'
    return {
        "sound": SAMPLE_EXPORT,
        **invalid_exports,
        "unused namesake": {
            **SAMPLE_EXPORT,
            "customers.csv": SAMPLE_EXPORT["customers.csv"] + "9,Diaz Cara,,,",
        },
        "no customers": {
            name: text
            for name, text in SAMPLE_EXPORT.items()
            if name != "customers.csv"
        },
        "strays + 100%": {
            "Orders.csv": SAMPLE_EXPORT["orders.csv"],
            "stores.csv": "a;b\n1;2",
            "products.csv": " \n",
        },
        "odd headers": {"stores.csv": malformed_stores_csv, "orders.csv": ""},
    }


def write_exports(output_dir: Path, exports: dict[str, str]) -> str:
    output_dir.mkdir(parents=True)
    for name, text in exports.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)
