"""Source tables for the tests. All rows are synthetic, including the malformed CSV lines."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from prepwright.sources.catalog import (
    TABLE_SCHEMAS,
    CUSTOMERS,
    EXPORT_LINES,
    FLOWERS,
    LOOKUPS,
    PREDICTIONS,
    PROPERTIES,
)

Rows = list[dict[str, Any]]

NAN = float("nan")
ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "string": "string",
    "date": "date32",
}
SINGLE_FAMILY_LAND_USE = "Single Family Residential"
EDGE_CASE_GENDERS = ["male", "Male ", "", "NA", "a.`b`", 'Ö\r\n,"']
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NA",
        "NULL",
        "NaN",
        "null",
        "0140",
        " padded ",
        "\ttab\t",
        "#hash",
        "a,b",
        ",",
        "${x}",
        "it's",
    ),
    *('"', '""', 'say "hi"', '"quoted"', '",', "\\", "back\\", '\\"', "\\N", "\\n"),
    *("\n", "\r", "\r\n", "two\nlines", "two\r\nlines", "ends\r", "\nstarts", "a\n\nb"),
    *("é", "é", "￮", "\U0001f3e0", "﻿mark", "line break", "long " * 12_000),
]

CUSTOMER_HEADER = "customer_id,gender,age,annual_income,spending_score"
FLOWER_HEADER = "Specimen.Id,Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Species"
CSV_FILES = {
    ("customers", "mixed.csv"): [
        *(
            CUSTOMER_HEADER,
            "1,Male,30,40,50",
            "1,Male,30,40,50",
            "",
            None,
            CUSTOMER_HEADER,
            " ",
            ",,,,",
        ),
        *(
            '"2"," a, ""b"" ","+7","-0","007"',
            '3,"",NA,"NULL",NaN',
            "4,na,1,2,3",
            "5,Male,37.5,1,1",
            "6,Male,1,1",
        ),
        *(
            "7,Male,1,1,1,",
            "8,Male,2147483648,1,1",
            "9223372036854775807,x,2147483647,-2147483648,0",
        ),
        *(
            "9223372036854775808,x,1,1,1",
            "9,x,٣,1,1",
            "10,x,1e2,1,1",
            "11,x,+,1,1",
            '12,x,"1,5",1,1',
            "13,x,1,1,nan",
        ),
    ],
    ("customers", "header_only.csv"): [CUSTOMER_HEADER],
    ("customers", "no_header.csv"): [None, "20,Female,1,2,3"],
    ("Customers", "other.csv"): [
        'a,a,,"x,y"',
        "1,2.5,NA,z",
        "-3,4,,5",
        'a,a,,"x,y"',
        "99999999999999999999,1,,2",
    ],
    ("flowers", "plain.csv"): [
        *(
            FLOWER_HEADER,
            "1,5.1,3.,.5,1e-1,a",
            '2,+1.5E+2,-0,NA,," b "',
            "3,1d,1,1,1,a",
            "4,Infinity,1,1,1,a",
        ),
        *(
            "5.0,1,1,1,1,a",
            "6,0x10,1,1,1,a",
            "7,.,1,1,1,a",
            "8,1e,1,1,1,a",
            "9,1,1,1,1",
            FLOWER_HEADER,
            "",
        ),
    ],
    ("flowers", "reordered.csv"): [
        '"SPECIES","petal_width","Petal.Length","SEPAL.WIDTH","sepal.length","specimen_id"',
        '"c, ""d""",1,2,3,4,5',
        "NULL,1,2,3,4,NA",
    ],
    ("flowers", "doubled_name.csv"): [
        FLOWER_HEADER.replace("Petal.Width", "petal_length"),
        "1,1,1,1,1,a",
    ],
    ("flowers", "extra_name.csv"): [
        FLOWER_HEADER + ",Notes",
        "1,1,1,1,1,a",
        "1,1,1,1,1,a,b",
    ],
    ("flowers", "blank_header.csv"): ["", "1,1,1,1,1,a"],
}


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    """Write every source table to Parquet. Omitted tables are empty and omitted fields are null."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_lookup_tables(descriptions: list[str | None]) -> dict[str, Rows]:
    return {
        name: [
            {f"{name}id": code, column: text} for code, text in enumerate(descriptions)
        ]
        for name, column in LOOKUPS.items()
    }


def make_edge_case_tables() -> dict[str, Rows]:
    rng = random.Random(1)

    def maybe_missing(value: Any, probability: float = 0.1) -> Any:
        return (
            rng.choice([None, NAN] if isinstance(value, float) else [None])
            if rng.random() < probability
            else value
        )

    def make_property(index: int) -> dict[str, Any]:
        generators = {
            "bigint": lambda: rng.randrange(7),
            "int": lambda: rng.randrange(20),
            "double": lambda: rng.randrange(21) / 2,
        }
        row = {
            name: maybe_missing(generators[data_type]())
            for name, data_type in TABLE_SCHEMAS[PROPERTIES].items()
            if data_type in generators
        }
        return row | {
            "id": 5_000 - 7 * index,
            "parcelid": index if index % 25 else 1,
            "propertylandusetypeid": maybe_missing(
                rng.choice([0] * 12 + [1, 2, 3, 99]), 0.02
            ),
            "regionidzip": maybe_missing(
                2**60 + rng.choice([0, 0, 0, 1, 1, 2, rng.randrange(40)])
            ),
            "fips": maybe_missing(rng.choice([1, 1, 1, 2, 2, 3]) if index > 2 else 4),
            "assessmentyear": maybe_missing(rng.choice([2014, 2015, 2016])),
            "latitude": maybe_missing(rng.gauss(4e7, 1e5), 0.03),
            "longitude": maybe_missing(rng.gauss(-1e8, 1e5), 0.03),
            "yearbuilt": maybe_missing(float(rng.randrange(1940, 1985))),
            "calculatedfinishedsquarefeet": maybe_missing(
                float(int(rng.lognormvariate(7, 1)))
            ),
            "taxvaluedollarcnt": maybe_missing(
                rng.choice([1e4, 5e5, rng.lognormvariate(13, 1)]), 0.3
            ),
            "taxamount": maybe_missing(
                rng.choice(
                    [0.0, 0.0, -0.0, 0.0, rng.gauss(0, 1e-200), rng.gauss(0, 1e100)]
                )
            ),
            "poolcnt": maybe_missing(0.1, 0.5),
            "garagecarcnt": maybe_missing(1.0, 1),
            "taxdelinquencyflag": None,
            "propertyzoningdesc": maybe_missing(rng.choice(EDGE_CASE_STRINGS[:-1])),
            "legaldescription": (
                EDGE_CASE_STRINGS[index] if index < len(EDGE_CASE_STRINGS) else None
            ),
        }

    def make_prediction() -> dict[str, Any]:
        parcel_id = 1 if rng.random() < 0.05 else rng.randrange(650)
        day_offsets = (
            [0, 1, 2, 2, 3, rng.randrange(300)]
            if parcel_id % 9 == 0
            else [2, 2, rng.randrange(2, 300)]
        )
        transaction_date = date(2018, 1, 2) - timedelta(rng.choice(day_offsets))
        log_error = rng.choice(
            [0.0, -0.0, 0.25, rng.gauss(0, 0.1), rng.gauss(0, 0.1), rng.gauss(0, 2)]
        )
        return {
            "parcelid": maybe_missing(parcel_id, 0.02),
            "logerror": maybe_missing(log_error),
            "transactiondate": maybe_missing(transaction_date, 0.02),
        }

    def make_customer(index: int) -> dict[str, Any]:
        return {
            "customer_id": index**6 - 1_000,
            "gender": maybe_missing(
                rng.choice(["Female", "Male"] * 8 + EDGE_CASE_GENDERS), 0.05
            ),
            "age": maybe_missing(
                rng.choice(
                    [
                        0,
                        30,
                        40,
                        41,
                        80,
                        81,
                        rng.randrange(18, 70),
                        rng.randrange(18, 70),
                    ]
                ),
                0.05,
            ),
            "annual_income": maybe_missing(
                rng.choice(
                    [0, 20, 40, 60, 137, 138, rng.randrange(140), rng.randrange(140)]
                ),
                0.05,
            ),
            "spending_score": maybe_missing(10 * rng.randrange(1, 10), 0.05),
        }

    def make_flower(index: int) -> dict[str, Any]:
        species_index = rng.randrange(3)
        measurements = {
            name: maybe_missing(int(rng.gauss(20 + 15 * species_index, 4)) / 10, 0.05)
            for name in list(TABLE_SCHEMAS[FLOWERS])[1:5]
        }
        return {
            "specimen_id": index,
            **measurements,
            "species": (
                maybe_missing(["a", "A", "a "][species_index]) if index else "single"
            ),
        }

    predictions = [make_prediction() for _ in range(1_500)]
    return {
        PROPERTIES: [make_property(index) for index in range(600)],
        PREDICTIONS: predictions + predictions[:200] + [{}] * 3,
        CUSTOMERS: [make_customer(index) for index in range(400)],
        FLOWERS: [make_flower(index) for index in range(300)],
        EXPORT_LINES: [
            {
                "dataset": dataset,
                "file_name": file_name,
                "line_no": line_no,
                "raw_line": line,
            }
            for (dataset, file_name), lines in CSV_FILES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        **_make_lookup_tables(
            [
                SINGLE_FAMILY_LAND_USE,
                SINGLE_FAMILY_LAND_USE.upper(),
                f"{SINGLE_FAMILY_LAND_USE} ",
                None,
                "Air",
                "b.`c`, 60 °C",
            ]
        ),
    }


def make_degenerate_tables() -> dict[str, Rows]:
    base_property = {
        "propertylandusetypeid": 0,
        "latitude": 1.0,
        "longitude": 2.0,
        "fips": 7,
        "regionidzip": 9,
    }
    base_property |= {"calculatedfinishedsquarefeet": 0.1, "taxvaluedollarcnt": 5.0}
    return {
        PROPERTIES: [
            {"id": 1, "parcelid": 1, "yearbuilt": 1961.0, **base_property},
            {"id": 2, "parcelid": 2, "yearbuilt": 1962.0, **base_property},
            {"id": 3, "parcelid": 3},
        ],
        PREDICTIONS: [
            {"parcelid": n, "logerror": 0.1, "transactiondate": date(2017, 12, 31)}
            for n in [1, 2] * 3
        ],
        CUSTOMERS: [
            {
                "customer_id": 1,
                "gender": "Male",
                "age": 30,
                "annual_income": 60,
                "spending_score": 80,
            },
            {
                "customer_id": 2,
                "gender": "Male",
                "age": 30,
                "annual_income": 60,
                "spending_score": 80,
            },
            {"customer_id": 3},
        ],
        FLOWERS: [
            {
                "specimen_id": n,
                "sepal_length": 0.1,
                "petal_width": 0.7 if n else 0.3,
                "species": "a",
            }
            for n in range(4)
        ],
        EXPORT_LINES: [
            {
                "dataset": "flowers",
                "file_name": "headless.csv",
                "line_no": 2,
                "raw_line": "1,1,1,1,1,a",
            }
        ],
        **_make_lookup_tables([SINGLE_FAMILY_LAND_USE]),
    }
