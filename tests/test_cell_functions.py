"""Tests for the cleansing functions on edge cases, and against Python's parsers on random synthetic text."""

import random
import uuid
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.comparing import create_df, collect_tuples
from tillstar.functions import dates, text
from tillstar.functions.keys import KEY_NAMESPACE
from tillstar.operators.calendar import date_spine, with_calendar
from tillstar.operators.cleanse import with_keys, with_money, with_quantity

SAMPLE_UUID = "919446ee-104d-506e-9eac-20ca0f91afae"


def create_cells_df(spark, values):
    """Create a single-column DataFrame so that tests exercise Spark's generated code instead of constant folding."""
    return create_df(spark, [(value,) for value in values], "cell string").repartition(
        2
    )


def apply_to_values(spark, function, values) -> dict:
    return dict(
        collect_tuples(create_cells_df(spark, values).select("cell", function("cell")))
    )


def generate_random_texts(alphabet, count=3_000, length_limit=8) -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    }


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.null_if_missing,
            dict.fromkeys(["", "NA", "#N/A N/A", None])
            | {" NA": " NA", "none": "none", " ": " "},
        ),
        (
            text.strip,
            {
                "\t a  b\xa0　\n": "a  b",
                " ": "",
                "​": "​",
                "a\xa0": "a",
                "~é": "~é",
                "": "",
            },
        ),
        (text.lower_label, {" On HOLD\t": "on hold", None: None}),
        (text.title_label, {"o'neil's": "O'Neil'S", "3d printer": "3D Printer"}),
        (text.title_label, {"MÜNCHEN süd": "München Süd", None: None}),
        (text.last_word, {"Depot North-West\xa0": "North-West", "": None, None: None}),
        (
            text.match_key,
            {
                "Weber, Anna": "anna weber,",
                "b A b": "a b b",
                "Émile zola": "zola émile",
            },
        ),
        (text.match_key, {" ": "", None: ""}),
        (
            text.snake_case,
            {
                "CustomerID": "customer_id",
                "Customer_ID": "customer_id",
                "Registration Date": "registration_date",
                "registration date": "registrationdate",
                "customer-\tname": "customer_name",
                "Customer_Name": "customer__name",
                "Address2Line": "address2_line",
            },
        ),
    ],
)
def test_text_functions_handle_edge_cases(spark, function, expected):
    assert apply_to_values(spark, function, expected) == expected


def test_title_case_and_match_key_match_python(spark):
    values = generate_random_texts(
        "aBßÉǆǅяЯª中3'- \t\xa0\N{WRAPPED PRESENT}\N{FULLWIDTH LATIN SMALL LETTER A}"
    )
    assert apply_to_values(spark, text.title_label, values) == {
        value: value.strip().title() for value in values
    }
    sorted_words = {value: " ".join(sorted(value.lower().split())) for value in values}
    assert apply_to_values(spark, text.match_key, values) == sorted_words


def test_id_variants_normalize_to_same_key(spark):
    id_variants = ["1", "1.0", " 1\t", "1.0 "]
    id_variants += [
        SAMPLE_UUID,
        f"{{{SAMPLE_UUID.upper()}}}",
        SAMPLE_UUID.replace("-", ""),
        f"urn:uuid:{SAMPLE_UUID}",
        f"{SAMPLE_UUID}.0",
    ]
    assert {
        row.key
        for row in with_keys(create_cells_df(spark, id_variants), key="cell").collect()
    } == {SAMPLE_UUID}


def test_non_uuid_ids_map_to_uuid5(spark):
    ids = {
        "01",
        "1.00",
        "p1",
        "P1",
        SAMPLE_UUID[:-1],
        f"{SAMPLE_UUID}0",
        f"{SAMPLE_UUID[:-1]}g",
        "",
        "9" * 40,
    } | generate_random_texts("aZ9-{é中")
    expected = {
        source_id: str(uuid.uuid5(uuid.UUID(KEY_NAMESPACE), source_id))
        for source_id in ids
    } | {None: None}
    assert (
        dict(collect_tuples(with_keys(create_cells_df(spark, expected), key="cell")))
        == expected
    )


def test_money_parsing_handles_edge_cases(spark):
    amounts = {
        "$1,234.50": "1234.50",
        "12,50": "1250",
        "1.234,56": "1.23",
        "-$5": "-5",
        "1_000": "1000",
    }
    amounts |= {
        "$ .5": "0.50",
        "5.": "5",
        "-.005": "-0.01",
        "0e50": "0",
        "1e-99999999999": "0",
    }
    amounts |= {"99999999.994" + "9" * 50: "99999999.99"}
    unparseable = [
        "€5",
        "(5)",
        "NaN",
        "Infinity",
        "5d",
        "1.2.3",
        ".",
        "$",
        "1e",
        "1 0",
        "٥",
        None,
    ]
    overflowing = ["1e8", "-99999999.995", "1e99999999999", "9" * 5_000]
    expected = {cell: (Decimal(amount), False) for cell, amount in amounts.items()}
    expected |= dict.fromkeys(unparseable, (None, False)) | dict.fromkeys(
        overflowing, (None, True)
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            with_money(create_cells_df(spark, expected), "amount", "cell")
        )
    } == expected


def test_money_rounding_matches_decimal_half_up(spark):
    rng = random.Random(2)
    values = {
        f"{rng.randrange(-10**6, 10**6)}5e-{rng.randrange(9)}" for _ in range(3_000)
    }
    expected = {
        value: Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    }
    assert (
        dict(
            collect_tuples(
                with_money(create_cells_df(spark, values), "amount", "cell").select(
                    "cell", "amount"
                )
            )
        )
        == expected
    )


def test_quantity_parsing_handles_edge_cases(spark):
    expected = {" 3\xa0": 3, "2.9": 2, "-2.9": -2, "0": 0, ".5": 0, "1e2": 100}
    expected |= {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)}
    expected |= dict.fromkeys(["two", "1,000", "1_0", "2f", "NaN", "inf", "", None], 1)
    expected |= dict.fromkeys(["2147483648", "-2147483649", "1e999"])
    parsed_rows = collect_tuples(
        with_quantity(create_cells_df(spark, expected), "quantity", "cell")
    )
    assert {cell: quantity for cell, quantity, _ in parsed_rows} == expected
    assert all(overflow == (quantity is None) for _, quantity, overflow in parsed_rows)


def test_date_parsing_handles_edge_cases(spark):
    expected = dict.fromkeys(
        ["2024-03-05", " 2024-3-5\n", "05.03.2024", "5/3/2024"], date(2024, 3, 5)
    )
    expected |= {
        "1.1.0001": date.min,
        "31/12/9999": date.max,
        "1582-10-10": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "03/25/2024",
            "29.02.2023",
            "5/3/24",
            "2024/03/05",
            "5.3/2024",
            "2024-03-05 10:00",
        ]
    )
    expected |= dict.fromkeys(
        ["0000-01-01", "1.1.0000", "+12024-01-01", "2024-03", "today", "", None]
    )
    assert apply_to_values(spark, dates.parse_date, expected) == expected


def test_calendar_attributes_match_python_across_years(spark):
    bounds_df = create_df(
        spark, [(date(2019, 12, 25),), (None,), (date(2027, 1, 9),)], "day date"
    )
    calendar_df = with_calendar(date_spine(bounds_df, "day"), "full_date")
    rows = calendar_df.withColumn("decoded", dates.key_date("date_key")).collect()
    assert (
        len({row.full_date for row in rows})
        == len(rows)
        == (date(2027, 1, 9) - date(2019, 12, 25)).days + 1
    )
    for day, *attributes in rows:
        iso = day.isocalendar()
        quarter = (day.month + 2) // 3
        assert attributes == [
            int(f"{day:%Y%m%d}"),
            day.year,
            quarter,
            day.month,
            iso.week,
            iso.weekday,
            day.day,
            day,
        ]


def test_date_spine_supports_full_date_range(spark):
    assert (
        date_spine(
            create_df(spark, [(date.min,), (date.max,)], "day date"), "day"
        ).count()
        == date.max.toordinal()
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "instant timestamp")
    assert collect_tuples(df.select(dates.utc_date("instant"))) == [
        (ts.date(),) for ts in timestamps
    ]
