"""Edge-case rows for every input table.

All data, including the corrupted text and files, is synthetic.
"""

import zipfile
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from stagelake import sales
from tests.helpers import (
    HEADER_LINE,
    make_csv,
    make_parquet,
    make_sale,
    corrupt_first_page,
    make_zip,
)

BOM = "\N{BYTE ORDER MARK}"
NOON = datetime(2025, 2, 1, 12)
FIRST_ID = 10**9

NUMBERS = [
    *[
        "12",
        " 12 ",
        "\t12\n",
        "12.",
        "12.7",
        "-12.7",
        "+7",
        "007",
        ".5",
        "-.5",
        ".",
        "-",
        "+",
        " ",
        "",
        None,
    ],
    *[
        "2147483647",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "0" * 50 + "3",
        "9" * 50,
        "1." + "4" * 60,
    ],
    *["1.005", "-1.005", "-0.004", "99999999.99", "99999999.995", "100000000"],
    *["1e3", "1.5E-2", "5e-3", "1e8", "e3", "1e"],
    *[
        "1,000",
        "$5",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "1_0",
        "1 2",
        "١٢",
        "１２",
        "\x0112",
        "12\xa0",
    ],
]

DATES = [
    *[
        "1/5/2014",
        "01/05/2014",
        "2/29/2016",
        "2/29/2015",
        "13/1/2014",
        "0/1/2014",
        "1/1/0000",
        "1/1/0001",
    ],
    *["10/10/1582", "12/31/9999", "1/5/14", "1/5/02014", "001/5/2014"],
    *[" 1/5/2014", "1/5/2014 ", "1/5/2014\n"],
    *[
        "1/5/2014 10:00",
        "2014-01-05",
        "2014-1-5",
        "05.01.2014",
        "5.1.2014",
        "١/٥/٢٠١٤",
        "",
        None,
    ],
]

COUNTRIES = [
    "a/b",
    "a%2Fb",
    "x=y",
    "a+b",
    " ",
    "008",
    "8",
    "NULL",
    "null",
    "_hidden",
    ".dot",
    "[a]*",
    "日本",
    "😀😀😀😀😀",
]

TEXTS = [
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " padded ",
    "#note",
    "x" * 9000,
]

CSV_FILES = {
    "Odd.1.csv": f"{BOM}\n  \r\n{HEADER_LINE}\r\nNorth,Aland\r\n\r\n{HEADER_LINE}\r\n"
    + "," * 20,
    "Odd.2.csv": '"Country","Net.Amt",,Units Sold\n"a,b",1e3,x,+5\n"",.5,,007\n , ,\t,\n"a,b",1e3,x,5',
    "Odd.3.csv": "Item Type,item_type\n1,2,3\n",
    "Odd.4.csv": "  \n\n",
    "Odd.5.csv": "Größe,TOTAL PROFIT,Back`tick,It's {x}\nlone\rcr,1.005,#a,a\\\n",
    "Odd.6.csv": "Region,Country\nSouth,Aland\n\t\n \x01\r\n  \n",
    "Odd.7.csv": "\t\nunder a tab\n",
    "odd.csv": "Whole,Wide,Empty\n123456789012345678,1234567890123456789,\n-1,1,\n",
    "no-dot": "Only Header",
    ".csv": "Region\nNorth\n",
    "Gone.csv": None,
}

_UNCOMPRESSED_ZIP = make_zip(
    {"a.csv": make_csv(make_sale()), "notes.txt": "intact"}, zipfile.ZIP_STORED
)

ARCHIVES = {
    "plain.zip": make_zip(
        {
            "Sales Records.csv": make_csv(
                make_sale(order_id="z1"), make_sale(order_id="z1")
            )
        }
    ),
    "mixed.zip": make_zip(
        {
            "a.csv": make_csv(make_sale()),
            "sub/": "",
            "sub/b.csv": "x",
            "../c.csv": "y",
            "D.CSV": "z",
        }
    ),
    "hidden.zip": make_zip(
        {
            name: make_csv(make_sale(order_id=name[:9]))
            for name in ["_a.csv", ".csv", "a:b.csv", "n" * 300 + ".csv"]
        }
    ),
    "escapes.zip": make_zip(
        {
            name: make_csv(make_sale(order_id=name))
            for name in ["a+b.csv", "a%20b.csv", "[é]#?.csv"]
        }
    ),
    "dialect.zip": make_zip(
        {name: content for name, content in CSV_FILES.items() if name.startswith("Odd")}
    ),
    "no-lines.zip": make_zip({"empty.csv": ""}),
    "clash.zip": make_zip({"a b.csv": "x", "a-b.csv": "y"}),
    "nested-clash.zip": make_zip({"a.csv": make_csv(make_sale()), "old/a.csv": "y"}),
    "wrong-checksum.zip": _UNCOMPRESSED_ZIP.replace(b"intact", b"broken"),
    "cut.zip": _UNCOMPRESSED_ZIP[:-30],
    "no-members.zip": make_zip({}),
    "_odd:name?x=1": make_zip({"a.csv": make_csv(make_sale())}),
    "..": b"",
    "": None,
}

CORRUPT_PAGE_PARQUET = corrupt_first_page(
    make_parquet(country=[1, 2], only_here=[3, 4])
)

PARQUET_FILES = [
    (
        "Odd",
        make_parquet(
            units_sold=pa.array([1, None], pa.int32()),
            country=["", "A"],
            unknown=[1.5, 2.5],
        ),
    ),
    ("Odd", make_parquet(country=["B"], units_sold=[2**40])),
    ("Odd", make_parquet(unknown=[3.5])),
    ("Odd", b"PAR1 cut"),
    ("Odd", CORRUPT_PAGE_PARQUET),
    ("odd", make_parquet(order_date=[date(2020, 1, 1)])),
    ("odd", make_parquet(order_date=pa.array([], pa.string()))),
    ("", make_parquet(region=["North"])),
    ("../no rows", make_parquet(region=pa.array([], pa.string()))),
    ("Unreadable", None),
]

OBJECTS = {
    "loose": 1,
    "gold/Odd": 1,
    "gold/Odd/_SUCCESS": 0,
    "gold/Odd/country=a%2Fb+c%2525%E9%zz%/part-0.parquet": 10_000_000,
    "gold/Odd/country=/part-0.parquet": 1,
    "gold/Odd/country=__HIVE_DEFAULT_PARTITION__/part-0.parquet": 1,
    "gold/Odd/country=Deep/more/part-0.parquet": 1,
    "gold/Odd/country=Empty/part-0.parquet": 0,
    "gold/Odd/country=Empty/.part-0.parquet.crc": 8,
    "gold/Stopped/_temporary/0/country=A/part-0.parquet": 5,
    "gold/Stopped/country=A/_SUCCESS": 0,
    "silver/Odd/country=A/part-0.parquet": 1,
}

FOLDERS = [
    "gold/Odd/country=Deep",
    "gold/Odd/country=Empty/",
    "gold/Odd/country=Empty",
    "gold/Odd/country=//",
    "gold/Stopped/country=A",
]


def _make_sales_rows() -> list[dict]:
    return [
        dict.fromkeys(sales.COLUMNS),
        dict.fromkeys(sales.COLUMNS, ""),
        *(
            make_sale(order_id="n", units_sold=text, total_profit=text)
            for text in NUMBERS
        ),
        *(make_sale(order_id="d", order_date=text) for text in DATES),
        *(make_sale(country=country) for country in COUNTRIES),
        *(make_sale(region=text, order_id=text, item_type=text) for text in TEXTS),
    ]


def _make_update_rows() -> list[dict]:
    before_dst_start = datetime(2025, 3, 9, 1, 30)
    times = [
        (None, NOON),
        (NOON, datetime(2025, 2, 15)),
        (NOON, datetime(2025, 2, 1, 13, 0, 0, 999_999)),
        (datetime(2024, 1, 1, 0, 0, 0, 500_000), datetime(2024, 1, 1)),
        (before_dst_start, before_dst_start.replace(hour=3, minute=0)),
    ]
    return [
        dict(row, sent_at=times[i % 5][0], received_at=times[i % 5][1])
        for i, row in enumerate(_make_sales_rows())
    ]


def _add_sequential_ids(id_column: str, rows) -> list[dict]:
    return [
        {id_column: row_id, **row} for row_id, row in enumerate(rows, start=FIRST_ID)
    ]


def _build_rows_by_table() -> dict[str, list[dict]]:
    body_by_url = {
        f"https://odd.example/{name}": body for name, body in ARCHIVES.items()
    }
    source_urls = [
        {"url": url, "listed_at": listed_at}
        for url in body_by_url
        for listed_at in (NOON, None)
    ]
    csv_files = [
        {"file_name": name, "landed_at": NOON, "content": text}
        for name, text in CSV_FILES.items()
    ]
    parquet_files = [
        {"dataset": dataset, "body": body} for dataset, body in PARQUET_FILES
    ]
    objects = [
        {"object_path": path, "size_bytes": size, "modified_at": NOON}
        for path, size in OBJECTS.items()
    ]
    partitions = [{"dataset": path.split("/")[1], "folder": path} for path in FOLDERS]
    columns = [
        {"dataset": "odd", "column_name": "whole", "data_type": dtype}
        for dtype in ("bigint", "string")
    ]
    return {
        "raw_sales": _make_sales_rows(),
        "sales_updates": _add_sequential_ids("update_id", _make_update_rows()),
        "source_urls": _add_sequential_ids("source_id", source_urls),
        "remote_files": [
            {"url": url, "http_status": 200, "body": body}
            for url, body in body_by_url.items()
        ],
        "raw_files": _add_sequential_ids("file_id", csv_files * 2),
        "parquet_files": _add_sequential_ids("file_id", parquet_files),
        "stage_objects": objects,
        "catalog_partitions": _add_sequential_ids("partition_id", partitions),
        "catalog_columns": _add_sequential_ids("column_id", columns),
        "country_names": [
            {"spelling": " ALAND", "country": "Åland", "region": "North"},
            {"spelling": "aland", "country": "Other", "region": "South"},
            {"spelling": "😀", "country": "😀😀😀😀", "region": "South"},
        ],
    }


def write_tables(sample_dir, folder) -> None:
    """Copy each table from ``sample_dir`` to ``folder``, appending its edge-case rows."""
    for name, rows in _build_rows_by_table().items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), folder / f"{name}.parquet"
        )
