"""A small synthetic edge-case dataset with nulls, duplicates, ties, extreme values and one hot key."""

import json
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    make_page_stream,
    pdf,
    make_positioned_page_stream,
)

DEALERS = ["HOT"] * 4 + ["D1", "D2", "D3", "D4", "d1", "D1 ", "", "É", None]
CHASSIS_NUMBERS = (
    ["UNKNOWN"] * 12 + [f"C{number}" for number in range(22)] + ["c1", "", None]
)
TECHNICIANS = ["T1", "T1", "T2", "T3", "T4", "T5", "t1", "", None]
MODELS = ["T2000", "T2000", "T4000", "t2000", None]
FAULT_CODES = ["P0420"] * 4 + ["p0420", "U1", "B2", " B2", "B-2", "", None]
AMOUNTS = ["100.00"] * 5 + ["0", "-40.05", "0.01", "250.55", "999.99", "1234.56", None]
PARTS = [
    "valve, pump",
    "Pump,VALVE , valve",
    "seal,pump,valve,hose,belt",
    " , ,",
    "",
    "o2 sensor,é",
    "a.c,\tseal",
    None,
]
WORDS = [
    "the",
    "the",
    "the",
    "P0420",
    "valve",
    "Pump",
    "sensor",
    "test",
    "U1",
    "diagnostic",
    "Prüfung",
    "検査",
    "b2",
    "a.c",
]
NOTES = [
    "Replaced  the valve.",
    "replaced the\r\nVALVE. ",
    "replaced the valve",
    "pump test 🚚",
    " \t",
    "",
    None,
]
TABLE_LINES = [
    "| a |  b\t|",
    "|x|y||\r",
    "||",
    "| :-: | --- |",
    "|-|",
    "|",
    "| open",
    "",
    "## Limits #",
    "#",
    "| - | z |",
]
EDITION_DATES = ["2020-01-01", "2020-01-01", None]
BASE_TIMESTAMP = datetime(2026, 1, 31, 12)

REQUESTS = [
    '{"query": "valve pump", "columns": ["chunk_text"]}',
    '{"query": "PUMP  valve valve", "columns": ["MODEL_number", "chunk_index", "model_number"], "limit": 5}',
    ' {"query": "pr\\u00fcfung \\"the\\"", "columns": ["relative_path"], "limit": null, "extra": [1, {"a": 2}]}\n',
    '{"query": "the", "columns": ["document_title", "document_type"], "limit": 2147483647}',
    '{"query": "the", "columns": ["chunk_text"], "limit": 2147483648}',
    '{"query": "zzz valve", "columns": ["chunk_text"], "limit": 3.0}',
    '{"query": "zzz yyy", "columns": ["chunk_text"], "limit": "3"}',
    '{"query": "valve", "columns": ["chunk_text"], "limit": true}',
    '{"query": "valve", "columns": ["chunk_text"], "limit": -1}',
    '{"query": "", "columns": ["chunk_text"], "limit": 1}',
    '{"query": "nowhere", "columns": ["chunk_text"]}',
    '{"query": "valve", "columns": ["chunk_text", null]}',
    '{"query": "valve", "columns": ["chunk_text", 1]}',
    '{"query": "valve", "columns": ["author"], "limit": 0}',
    '{"query": "valve", "columns": []}',
    '{"query": "valve", "columns": "chunk_text"}',
    '{"Query": "valve", "columns": ["chunk_text"]}',
    '{"query": 420, "columns": ["chunk_text"]}',
    '{"query": null}',
    '{"query": "valve", "columns": ["chunk_text"]} trailing',
    '{"query": "valve", "columns": ["chunk_text"]}]',
    '{"query": "valve", "columns": ["chunk_text"]}, {}',
    '[{"query": "valve", "columns": ["chunk_text"]}]',
    "{'query': 'valve', 'columns': ['chunk_text']}",
    '{"query": "valve", "col',
    *["{}", "null", '"valve"', "", None],
]

PATHS = [
    "MODEL-T4000_Service_Guide.pdf",
    "old/MODEL-MODEL-T9000_T2000_Service_Guide.pdf_Service_Guide.pdf",
    "WARRANTY-POLICY_T6000.pdf",
    "WARRANTY🚚POLICY.pdf",
    "warranty_policy.pdf",
    "100% [a+b] {c}/WARRANTYPOLICY (1).pdf",
    "_drafts/.hidden.pdf",
    "guide.PDF",
    "notes.txt",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_dealer_network_tables(rng),
        **_generate_library_tables(rng),
        **_generate_file_tables(rng),
    }


def write_dataset(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table as a directory of two Parquet files."""
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                make_arrow_table(name, rows[part::2]),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def _generate_rows(
    rng: random.Random, count: int, **column_choices: list
) -> list[dict]:
    rows = [
        {name: rng.choice(choices) for name, choices in column_choices.items()}
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 8)


def _generate_text(
    rng: random.Random, word_count: int, separators: tuple[str, ...] = (" ",)
) -> str:
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(word_count)
    )


def _generate_dealer_network_tables(rng: random.Random) -> dict[str, list[dict]]:
    dates = [
        date(2024, 12, 31) + timedelta(offset)
        for offset in (-731, -365, -334, -92, -61, -31, -30, 0, 1, 6, 95)
    ]
    dates.append(None)
    service_records = _generate_rows(
        rng,
        600,
        service_id=[*range(500), 2**40, -1, None, None, *[7] * 30],
        chassis_number=[*CHASSIS_NUMBERS, "ORPHAN"],
        service_dealer_id=[*DEALERS, "ORPHAN"],
        technician_id=[*TECHNICIANS, "ORPHAN"],
        service_date=dates,
        service_type=["WARRANTY"] * 8
        + ["REPAIR", "MAINTENANCE", "RECALL", "warranty", "WARRANTY ", None],
        service_amount=AMOUNTS * 20 + ["99999999.99"],
        parts_replaced=PARTS,
        technician_notes=NOTES,
        fault_code=FAULT_CODES,
        claim_status=["APPROVED", "APPROVED", "DENIED", "PENDING", "Denied", None],
        warranty_type=["BASIC", "POWERTRAIN", None],
        customer_pay=["N", "N", "Y", "y", None],
        mileage=[0, 1000, 1000, 150_000, 9_999_999, 2**31 - 1, -(2**31), None],
    )
    repeated_claim = {
        "service_type": "WARRANTY",
        "service_dealer_id": "D4",
        "fault_code": "U1",
    }
    return {
        "dealers": _generate_rows(
            rng,
            24,
            dealer_id=[*DEALERS, "IDLE"],
            dealer_name=["A", 'B, "b"', None],
            region=["N", "n", None],
        ),
        "vehicles": _generate_rows(
            rng,
            60,
            chassis_number=CHASSIS_NUMBERS,
            model=MODELS,
            year=[2021, 2022, None],
            engine_type=["diesel", None],
            msrp=["800.00", "1000.01", "0", None, "800.00"],
            reliability_rating=[1, 4, None],
        ),
        "technicians": _generate_rows(
            rng,
            12,
            technician_id=TECHNICIANS,
            current_dealer_id=DEALERS,
            hire_date=dates,
            certification_level=["Lead", "Trainee", None],
            performance_rating=[1, 2, 5, None],
        ),
        "vehicle_sales": _generate_rows(
            rng,
            90,
            chassis_number=CHASSIS_NUMBERS,
            sales_dealer_id=DEALERS,
            sale_date=dates,
            sale_price=[*AMOUNTS, "90005", "-90005"],
        ),
        "service_records": service_records + [repeated_claim] * 25,
    }


def _generate_library_tables(rng: random.Random) -> dict[str, list[dict]]:
    valid_vectors = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(12)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [1.0] * 31,
        *([value] + [1.0] * 31 for value in (None, math.nan, math.inf)),
    ]
    vectors = [
        *valid_vectors,
        *valid_vectors,
        [4 * x for x in valid_vectors[0]],
        *invalid_vectors,
    ]
    texts = (
        [_generate_text(rng, rng.randint(1, 25)) for _ in range(20)]
        + ["", "--- ???"]
        + ["the valve test"] * 10
    )
    labels = {
        "document_type": ["SERVICE_GUIDE"] * 3 + ["WARRANTY_POLICY"],
        "document_title": ["A", "B"],
        "model_number": MODELS,
    }
    keys = [
        {"relative_path": path, "chunk_index": index}
        for path in PATHS
        for index in (0, 1, 2, 4, 10)
    ]
    chunks = [
        {**key, **row}
        for key, row in zip(
            keys[5:],
            _generate_rows(rng, 50, **labels, chunk_text=texts, embedding=vectors),
        )
    ]

    changes = []
    for sequence, row in enumerate(
        _generate_rows(rng, 60, **labels, chunk_text=[*texts, None])
    ):
        unchanged = {
            name: value
            for name, value in rng.choice(chunks).items()
            if name != "embedding"
        }
        key = rng.choice([*keys, *[keys[0]] * 20])
        payload = rng.choice(
            [
                {**key, **row},
                {**key, "is_deleted": True},
                unchanged,
                {**unchanged, "document_title": None},
            ]
        )
        changed_at = BASE_TIMESTAMP + timedelta(hours=sequence)
        lag = timedelta(seconds=rng.choice([-1.5, 0, 20, 3600, 3600.9, 3601, 250_000]))
        timestamps = {"changed_at": changed_at, "received_at": changed_at + lag}
        changes.append(
            {"change_seq": sequence - 3, "is_deleted": False, **timestamps, **payload}
        )
    changes += rng.sample(changes, 8)
    rng.shuffle(changes)

    queries = _generate_rows(
        rng,
        32,
        query_text=[
            "the valve",
            "VALVE the",
            "p0420 diagnostic the test",
            "検査",
            "PRÜFUNG",
            "nowhere",
            "?!",
            "",
            None,
        ],
        max_hits=[1, 2, 3, 7, 500, 0, -1, None],
        document_type=[None, None, "SERVICE_GUIDE"],
        model_number=[None, None, None, "T2000", "T1"],
        embedding=vectors,
    )
    requests = [
        {
            "request_id": i,
            "requested_at": BASE_TIMESTAMP + timedelta(hours=5 * i),
            "request_json": text,
        }
        for i, text in enumerate(REQUESTS + REQUESTS[:7])
    ]
    return {
        "library_chunks": chunks,
        "chunk_changes": changes,
        "search_queries": [{"query_id": i, **row} for i, row in enumerate(queries)],
        "search_requests": requests + requests[:4],
    }


def _generate_file_tables(rng: random.Random) -> dict[str, list[dict]]:
    texts = [
        _generate_text(rng, 900, (" ",) * 120 + ("\n", "\n\n", "\n# ", "\n\n\n")),
        _generate_text(rng, 700, (" ",) * 30 + ("\r\n",)),
        _generate_text(rng, 700, ("🚚",)),
        *(
            "x" * 749 + separator + "y" * 1000
            for separator in (" ", "  ", "\n\n", "\n#")
        ),
        *("x" * length for length in (1500, 1501)),
        "x" * 1499 + "\n#" + " z" * 50,
        *["the valve test", "the valve test", " \n ", "", None],
    ]
    parser_outputs = [
        json.dumps(
            {"content": text, "metadata": {"pageCount": 2}}, ensure_ascii=bool(i % 2)
        )
        for i, text in enumerate(texts)
    ]
    parser_outputs += [
        '{"error": "locked"}',
        '{"content": 7}',
        '{"Content": "x"}',
        '{"a": {"content": "x"}}',
        '{"content": "cut',
        "[]",
        None,
    ]
    markdown_tables = "\n".join(random.Random(4).choices(TABLE_LINES, k=400))
    long_lines = texts[1].replace("検査", "x").split("\r\n")
    documents = [
        pdf(
            [
                make_page_stream(("Guide", 16), "", "Test the (P0420) sensor \\ 90 °C"),
                make_page_stream(*long_lines),
            ]
        ),
        pdf(
            [
                make_page_stream("The valve"),
                make_page_stream(),
                make_page_stream("test"),
            ],
            compress=True,
        ),
        pdf([make_page_stream("Secret")], trailer=b"/Encrypt 9 0 R"),
        pdf([make_page_stream("Cut short")])[:-10],
        b"",
        pdf([make_page_stream("")]),
        pdf([make_page_stream("A hidden oxygen sensor")]),
        pdf([make_page_stream("Upper case")]),
        b"plain text",
    ]
    csv_files = {
        "dealers.csv": 'id,name,region\r\nD1,"A, ""B""\r\nC",N\r\nD2,,\\N',
        "_in box/50%+/dealers.csv": 'h\nD1,A,"open',
        "a/sales.csv": "h\nC1,D1,2024-02-29,940.05\nC2,D2,,1\n",
        "a/vehicles.csv": "",
        "a/technicians.csv": "only a header\n",
        "a/service.csv": 'h\n7,C1,D1,T1,2025-01-02,WARRANTY,59.945,"",\\n é,P1,,,N,5\n'
        ',,,,,,,,"\\N",,,,,\n9001,,,,,,,,,,,,,\n',
        "_b/service.csv": "h\n7,C2,,,,,,,,,,,,\n7,C3,,,,,,,,,,,,\n",
        "c/service.csv": "h\n8,,,,,,,,,,,,,\n8,,,,2025-02-30,,,,,,,,,\n",
        "c/SERVICE.CSV": "h\nignored",
    }
    return {
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        "benchmark": [
            {"item_id": i, "text": text}
            for i, text in enumerate(
                [
                    texts[0][203:300],
                    "the valve test",
                    "the valve test",
                    "The valve",
                    "x",
                    "",
                    None,
                ]
            )
        ],
        "parsed_documents": [
            {"relative_path": f"{i}/{PATHS[i % 7]}", "parser_output": output}
            for i, output in enumerate(parser_outputs)
        ]
        + [
            {"relative_path": path, "parser_output": parser_outputs[0]}
            for path in PATHS[7:]
        ]
        + [
            {
                "relative_path": "tables.pdf",
                "parser_output": json.dumps({"content": markdown_tables}),
            }
        ],
        "layout_documents": [
            {
                "relative_path": PATHS[0],
                "modified_at": BASE_TIMESTAMP,
                "file_bytes": documents[0],
            },
            {
                "relative_path": "b.pdf",
                "modified_at": BASE_TIMESTAMP,
                "file_bytes": pdf(
                    [make_positioned_page_stream((9, 1, "pump"), (1, 9, "the"))]
                ),
            },
        ],
        "policy_editions": [
            {"relative_path": path, "effective_date": day}
            for path in PATHS
            for day in EDITION_DATES
        ],
        "staged_documents": [
            {
                "relative_path": path,
                "modified_at": BASE_TIMESTAMP,
                "file_bytes": content,
            }
            for path, content in zip(PATHS, documents)
        ],
        "staged_csv_files": [
            {
                "relative_path": path,
                "modified_at": BASE_TIMESTAMP + timedelta(days=i % 2),
                "file_text": text,
            }
            for i, (path, text) in enumerate(csv_files.items())
        ],
    }
