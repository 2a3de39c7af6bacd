"""Generate small landing tables dominated by edge cases. All data, including the corrupt records, is synthetic."""

import json
import math
from datetime import date, timedelta
from random import Random

from panelspark.domain import BENCHMARK_COLUMNS, FOOD_ITEMS, PANEL_INDICATORS
from tests.support import make_timestamp, make_zip

COUNTRIES = [
    ("AAA", "Côte d'Azur, Free", "Azur", "SAS", "LIC"),
    ("BBB", "Bolan", None, "LCN", "LMC"),
    ("CCC", "Bolas", "Bolas", None, None),
    ("DDD", "ÉLAN", "Élan", "OTH", "LIC"),
    ("EEE", "élan ", "Other Élan", "SSF", "unknown"),
    ("LMC", "Lumac", "Named like a benchmark", "SAS", "UMC"),
    ("SIL", "X", "Never reports", "SSF", "LIC"),
]
CATALOG = [
    (
        f"IND.{position}",
        indicator,
        {"total_population": "persons", "fertility_rate_total": "births per woman"}.get(
            indicator, "percent"
        ),
        -15.0 if indicator == "population_growth_annual_pct" else 0.0,
        1e10 if indicator == "total_population" else 100.0,
        [True, False, None][position % 3],
    )
    for position, indicator in enumerate(PANEL_INDICATORS)
]
SERIES_BY_INDICATOR = {indicator: series for series, indicator, *_ in CATALOG}

_CODES = ["AAA", "AAA", "AAA", "BBB", "CCC", "DDD", "EEE", "ZZZ"]
_LABELS = [f"YR{year}" for year in range(2008, 2026)] + [
    "YR2015Q1",
    "2016",
    "YR2018 ",
    "YR2018\n",
    "YR",
    "YR٢٠١٥",
]
_VALUE_TEXTS = [
    *[
        "12.5",
        " 12.5 ",
        "1.25e1",
        ".5",
        "+7",
        "5.",
        "-0.004",
        "12.345",
        "0.285",
        "28.5",
    ],
    *[
        None,
        "",
        " ",
        "<2.5",
        "> 95",
        "<",
        "12,5",
        "1.0d",
        "Infinity",
        "NaN",
        "1e999",
        "12\n",
        "\t3",
        "0x10",
        "1_0",
    ],
]
_YEAR_LABELS = [
    "2019",
    "2020-2022",
    "2016 - 2018",
    "2007-2009",
    "2010",
    "2018-20",
    "2019/20",
    "2021.0",
    "-",
    "",
    None,
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    random = Random(seed)
    return {
        "countries": COUNTRIES,
        "series_catalog": CATALOG,
        "macro_records": _with_duplicates(random, _generate_macro_records(random)),
        "macro_revisions": _with_duplicates(random, _generate_macro_revisions(random)),
        "food_rows": _generate_food_rows(random),
        "food_archives": _generate_food_archives(random),
        "poverty_responses": _generate_poverty_responses(random),
        "markets": [
            (market_id, random.choice(_CODES), None, *_generate_coordinates(random))
            for market_id in range(-1, 24)
        ],
        "price_quotes": _with_duplicates(random, _generate_price_quotes(random)),
        "conflict_events": _with_duplicates(random, _generate_conflict_events(random)),
    }


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + random.choices(rows, k=len(rows) // 8) + [rows[0]] * 40
    random.shuffle(rows)
    return rows


def _generate_macro_value(random: Random, series: str) -> float | None:
    if series == SERIES_BY_INDICATOR["total_population"]:
        return random.choice(
            [None, 0.0, 1_005_000.0, 28_285_000.0, float(random.randrange(10**9))]
        )
    rounding_ties = [1.00005, 12.34565, 12.344995, 0.285, 2.675, -0.00005, -1.005]
    typical_values = [round(random.uniform(0, 100), 6) for _ in range(12)]
    return random.choice(
        [
            None,
            None,
            None,
            0.0,
            100.0,
            4200.0,
            50.0,
            50.0,
            *rounding_ties,
            *typical_values,
        ]
    )


def _generate_macro_records(random: Random) -> list[tuple]:
    rows = []
    for economy in [*sorted(set(_CODES)), *BENCHMARK_COLUMNS]:
        missing_year = (
            "YR2013" if economy in BENCHMARK_COLUMNS else random.choice(_LABELS)
        )
        for series in [*SERIES_BY_INDICATOR.values(), "UNLISTED"]:
            density, is_constant = (
                random.choice([0.0, 0.1, 0.5, 0.9, 1.0]),
                series == "IND.1" or random.random() < 0.1,
            )
            for label in _LABELS:
                if label != missing_year and random.random() < density:
                    values = [
                        0.1 if is_constant else _generate_macro_value(random, series)
                        for _ in range(3)
                    ]
                    rows += [
                        (series, economy, label, value)
                        for value in values[: random.choice([1] * 8 + [2, 3])]
                    ]
    return rows


def _generate_macro_revisions(random: Random) -> list[tuple]:
    economies = ["AAA", "BBB", "SIL", "ZZZ", "WLD", "SSF"]
    series_codes = [
        SERIES_BY_INDICATOR[name]
        for name in ("poverty_ratio", "child_stunting_pct", "total_population")
    ]
    keys = [
        (
            random.choice([*series_codes, "UNLISTED"]),
            random.choice(economies),
            random.choice(_LABELS),
        )
        for _ in range(120)
    ]
    changes = [
        (
            *random.choice([keys[0], *random.choices(keys, k=3)]),
            random.choice([None, 1.5, 1.5, 60.125]),
            random.random() < 0.25,
        )
        for _ in range(400)
    ]
    changes += [
        (series, "BBB", "YR2012", 9.0, True) for series in SERIES_BY_INDICATOR.values()
    ]
    return [
        (
            revision_id,
            *change,
            make_timestamp(7 * random.randrange(25)),
            make_timestamp(random.uniform(0, 200)),
        )
        for revision_id, change in enumerate(changes)
    ]


def _generate_food_rows(random: Random) -> list[tuple]:
    known_areas = [area for _, area, *_ in COUNTRIES[:5]]
    unmatched_areas = [
        "Bola",
        "BOLAN ",
        "Bloan",
        "Bolann",
        "Élan",
        "elan",
        "Cote d'Azur, Free",
        "",
        "Y",
        "Far away",
        None,
    ]
    items = [
        *FOOD_ITEMS * 3,
        "Grain bought",
        "Grain-bought",
        "GRAIN (bought)",
        "12 `a.b`",
        "Café",
        "Year",
        "()",
        None,
    ]
    row_ids = random.sample(range(-50, 5000), 1500)
    return [
        (
            row_id,
            random.choice(known_areas * 5 + unmatched_areas),
            random.choice(items),
            "Value",
            random.choice(_YEAR_LABELS),
            "%",
            random.choice(_VALUE_TEXTS),
        )
        for row_id in row_ids
    ]


def _generate_bulk_csv(random: Random, header: list[str], num_rows: int) -> str:
    choices = {
        "Area": [area for _, area, *_ in COUNTRIES[:2]] + [None],
        "Item": FOOD_ITEMS,
        "Year": _YEAR_LABELS[: random.choice([1, 3, 11])],
        "Value": _VALUE_TEXTS[: random.choice([6, 25])],
        "Flag": ["1", " -12 ", "9" * random.choice([18, 19])],
        "Note": [None, 'said "so"', "two\r\nlines\n\nand a gap", "\x85"],
    }
    records = [header] + [
        [random.choice(choices.get(name, [None])) for name in header]
        for _ in range(num_rows)
    ]
    csv_lines = [
        ",".join(
            '"' + field.replace('"', '""') + '"' if field else "" for field in record
        )
        for record in records
    ]
    return "".join(
        line + random.choice(["\n", "\r\n", "\r\n\r\n"]) for line in csv_lines
    )


def _generate_food_archives(random: Random) -> list[tuple]:
    expected_header = [
        "Area",
        "Item",
        "Element",
        "Year",
        "Unit",
        "Value",
        "Flag",
        "Note",
    ]
    headers = [expected_header] * 5 + [
        expected_header[::-1],
        [*expected_header, "Extra"],
        ["Value", "Area", "Item", "Year"],
        ["Zone", *expected_header[1:]],
    ]
    contents = [
        make_zip({"data.csv": _generate_bulk_csv(random, header, 40)})
        for header in headers
    ]
    contents += [
        None,
        b"",
        b"<html>Not found</html>",
        contents[0][:200],
        make_zip({}),
        make_zip({"empty.csv": ""}),
    ]
    contents += [
        make_zip({"DATA.CSV": _generate_bulk_csv(random, expected_header, 3)}),
        make_zip({"data.csv": _generate_bulk_csv(random, expected_header, 0)}),
        make_zip(
            {
                "flags.csv": "Flag,Meaning\nE,estimate\n",
                "data.csv": _generate_bulk_csv(random, expected_header, 3),
            }
        ),
        make_zip(
            {
                "doc/": "",
                "readme.txt": "",
                "z.csv": _generate_bulk_csv(random, expected_header, 9),
                "a.csv": "other\n",
            }
        ),
    ]
    random.shuffle(contents)
    rows = [
        (
            archive_id,
            f"file{archive_id % 4}.zip",
            make_timestamp(archive_id // 3),
            content,
        )
        for archive_id, content in enumerate(contents)
    ]
    return [
        *rows,
        (
            99,
            "once.zip",
            make_timestamp(0),
            make_zip({"data.csv": _generate_bulk_csv(random, expected_header, 20)}),
        ),
    ]


def _generate_poverty_record(random: Random) -> object:
    if random.random() < 0.06:
        return random.choice(
            [None, 3, "text", '{"mpi": 0.5}', [{"mpi": 0.5}], {}, True]
        )
    invalid_values = [None, "withheld", "NaN", "1.0d", "", True, [1], {"value": 1}]
    choices = {
        "location_code": [*_CODES, None],
        "admin1_code": [None] * 8 + [f"d{index}" for index in range(24)] + ["", "é"],
        "admin_level": [0, 0, 0, 0.0, 1, "0", False, None],
        "mpi": [
            0.2,
            0.2,
            0.2345,
            "0.25",
            1,
            1e-7,
            25.0,
            round(random.random(), 4),
            random.choice(invalid_values),
        ],
        "headcount_ratio": [
            40,
            40.0,
            "40",
            "4e1",
            12.345,
            round(random.uniform(-5, 105), 3),
            random.choice(invalid_values),
        ],
        "intensity_of_deprivation": [
            50,
            50,
            50.5,
            0.1 + 0.2,
            100,
            random.choice(invalid_values),
        ],
        "reference_period_start": ["2015-01-01T00:00:00"] * 4
        + [
            "2006",
            "2008-06",
            2019,
            "2030-01",
            "06/2015",
            "201",
            None,
        ],
    }
    record = {
        name: random.choice(values)
        for name, values in choices.items()
        if random.random() < 0.95
    }
    return record | random.choice(
        [{}] * 30 + [{"MPI": 0.9}, {"a.b c": {"mpi": 0.9}}, {"flags": []}]
    )


def _generate_poverty_responses(random: Random) -> list[tuple]:
    rows = []
    for response_id in random.sample(range(1000), 160):
        run = random.randrange(5)
        body = json.dumps(
            {
                "data": [
                    _generate_poverty_record(random)
                    for _ in range(random.randrange(25))
                ]
            }
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            body[:-9],
            body + "}",
            body + body,
            f"[{body}]",
            "null",
            "{'data': [{}]}",
        ]
        empty_bodies = [
            "{}",
            '{"data": null}',
            '{"data": [null]}',
            '{"data": {"mpi": 1}}',
            '{"Data": [{}]}',
            '{"data": "[{}]"}',
        ]
        # Simulate API outages in the first and fourth runs.
        valid_bodies = [] if run in (0, 3) else [body, f" \n{body}\n"] * 20
        status = random.choice([200] * 12 + [None, 206, 429, 503])
        request = (
            date(2025, 1, 6) + timedelta(weeks=run),
            random.choice(_CODES),
            random.choice([1, 1, 2]),
        )
        rows.append(
            (
                response_id,
                *request,
                make_timestamp(random.randrange(3)),
                status,
                random.choice(valid_bodies + malformed_bodies + empty_bodies),
            )
        )
    return rows


def _generate_coordinates(random: Random) -> tuple:
    latitude, longitude = random.choice(
        [(10.0, 179.95), (10.0, 179.95), (-33.0, 20.0), (89.9, 0.0)]
    )
    longitude_jitter = 170 if latitude > 89 else 0.25
    nearby_point = (
        latitude + random.uniform(-0.2, 0.1),
        (longitude + random.uniform(-longitude_jitter, longitude_jitter) + 180) % 360
        - 180,
    )
    return random.choice(
        [nearby_point] * 12
        + [(latitude, longitude)] * 3
        + [(None, longitude), (latitude, None)]
    )


def _generate_price_quotes(random: Random) -> list[tuple]:
    rows = []
    for market_id in [0, 1, 2, 3, 4, 77]:
        for commodity in ["maize", "Maize ", "niébé"]:
            start_date = date(2020, 1, 1) + timedelta(days=random.randrange(300))
            for _ in range(random.choice([1, 2, 25, 90, 200])):
                day_offset = random.randrange(800)
                base_price = (
                    round(
                        math.exp(0.3 * math.sin(day_offset / 60) + random.gauss(0, 0.1))
                        * 8
                    )
                    / 2
                )
                price = random.choice(
                    [base_price] * 15 + [10 * base_price, None, 0.0, -1.0]
                )
                observed_date = start_date + timedelta(days=day_offset)
                reported_at = make_timestamp(
                    (observed_date - date(2025, 1, 1)).days
                    + random.choice([0, 0, 2, 30.999, 31, 90])
                )
                country = random.choice([_CODES[market_id % 8]] * 20 + ["BBB"])
                rows.append(
                    (country, market_id, commodity, observed_date, price, reported_at)
                )
    return [
        (quote_id, *row)
        for quote_id, row in zip(
            random.sample(range(-9, 9999), len(rows)), rows, strict=True
        )
    ]


def _generate_conflict_events(random: Random) -> list[tuple]:
    def make_event_version(event_id: int, issued_day: int) -> tuple:
        event_date = date(2020, 6, 1) + timedelta(
            days=random.choice([random.randrange(900), random.randrange(300, 325)])
        )
        event_type = random.choice(["riot", "Riot", "unknown", None])
        fatalities = random.choice([0, 3, None, 2**31 - 1])
        return (
            event_id,
            make_timestamp(issued_day),
            random.choice(_CODES),
            event_date,
            event_type,
            *_generate_coordinates(random),
            fatalities,
        )

    return [
        make_event_version(event_id, issued_day)
        for event_id in range(-3, 260)
        for issued_day in random.sample(range(9), random.choice([1, 1, 3]))
    ]
