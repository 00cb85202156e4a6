"""Generate a small dataset of edge-case rows.

All names, articles and files are synthetic, and the malformed ones are intentional. The data is
skewed: one article ID, company, day and vector each account for about a third of their table's rows.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from ledgerline import tables

START_TIME = datetime(2024, 12, 20, 23, 30, tzinfo=timezone.utc)
BATCHES = [
    f"BATCH_{day}T020000"
    for day in ("20231101", "20240101", "20240701", "20241201", "20250301")
]
CLEAN_BATCHES = BATCHES[1::2]
LONG_NAME = (
    "Quillon Harbourside International Maritime Logistics and Cold Storage Partners"
)

COMPANIES = [
    ("Veltrix Systems", "2006", "Oslo", "9999", "Machine Minds", "True", "VLX"),
    (
        "Orbanite Corp.",
        "2006.0",
        " Bonn ",
        "10000",
        " machine\xa0 MINDS",
        " TRUE ",
        None,
    ),
    ("ORBANITE", " 2030\t", "", "30000", "Payments", "yes", " "),
    ("Orbanite", "unknown", None, "30001", None, "1", "ORB"),
    ("Brumadore Labs", "1e3", "Lyon", "12,400", "Robots", None, None),
    ("Brumadora Labs", "1999", "Lyon", "412.5", "Shared", "False", None),
    ("Tårézild", "2010", "Århus", "2147483648", "Payments", "false", None),
    ("北京数据", "2015", None, "-5", "", "", None),
    ("東京", None, None, "500+", "Payments", None, None),
    ("Inc", "2001", None, "3", "Machine Minds", None, None),
    (LONG_NAME, "1980", "Hull", "70", "Payments", "True", None),
    (" ", "2000", None, None, None, None, None),
]
ALIASES = [
    ("VLX", "Veltrix Systems", False),
    ("Veltrix / Orbanite", "Orbanite", True),
    ("Ghost", "Nowhere Holdings", None),
    ("orbanite", "Veltrix Systems", False),
    ("Veltrix System", "Tårézild", False),
    ("Hollow", " ", True),
    ("Void", None, None),
]
CATEGORIES = [
    ("AI_ML", 0, ["Machine Minds", "Künstliche Intelligenz", "Shared", None, " "]),
    ("PAYMENTS", 2, ["Payments", "payments ", " SHARED"]),
    ("UNUSED", 1, None),
]

COMPANY_NAME_VARIANTS = [
    *[company[0] for company in COMPANIES],
    *[alias[0] for alias in ALIASES],
    *[
        "veltrix systems, inc.",
        "Veltirx Systems",
        "Brumador Labs",
        "Brumadore Labs\tLLC",
        "Brmdore Lbs",
    ],
    *[
        "Zanthorium Works",
        "Zanthorum Works",
        "Zanthorm Work",
        "Zanthor Wor",
        "vlx",
        "Orbanite Inc Ltd",
    ],
    *[
        "Orbanxyz",
        "!!!",
        "",
        None,
        LONG_NAME.replace("Cold", "Bold"),
        LONG_NAME[:-19],
        LONG_NAME[::-1],
    ],
]
VALID_AMOUNTS = [
    *[
        "$5.2B",
        "$75.5M",
        "$5.2 billion",
        "$5,200,000,000",
        "61M USD",
        "61musd",
        "€2,100,000,000",
        "£1B",
    ],
    *[
        "¥300,000,000,000",
        "$10.0M - $20.0M",
        "$10 - $20M",
        "€10M - 20M",
        "$2.5",
        "$3.5",
        "\xa0$ 9 MILLION\t",
    ],
    *["+1.5e9", ".5b", "5.m", "$50,000,000", "$50,000,001", "9e18"],
]
INVALID_AMOUNTS = [
    *[
        None,
        "",
        " ",
        "N/A",
        " - ",
        "null",
        " NOT DISCLOSED ",
        "not  disclosed",
        "$5M USD",
        "5M EUR",
        "$500K",
    ],
    *[
        "$10M-$20M",
        "1 - 2 - 3",
        "$5M - ",
        "nan",
        "inf",
        "5d",
        "0x1p3",
        "1_000",
        "1e19",
        "1e999 - -1e999",
    ],
    *["USD 70M", " usd80M", "USD 5M - USD 6M", ",$5", "٥"],
]
VALID_DATES = [
    *[
        "2022-02-17",
        " 2023-11-30\n",
        "21 feb 2020",
        "1  MAY\t2023",
        "October 19, 2022",
        "2024-09-11T23:59:59Z",
    ],
    *[
        "04/05/2023",
        "4/4/2022",
        "03-11-2024",
        "12-10-2021",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
]
INVALID_DATES = [
    *[
        None,
        "",
        "sometime",
        "2022/02/17",
        "2023-02-30",
        "13/13/2023",
        "21 February 2020",
        "Oct 19, 2022",
    ],
    *[
        "0000-01-01",
        "2021-09-11T24:00:00Z",
        "00/10/2020",
        "31 Apr 2021",
        "1 Sept 2021",
        "99999999999",
    ],
]
# Date order evidence for each batch: month-first, day-first, both, neither, and a different order
# per separator.
DATE_CONVENTION_HINTS = [
    ["02/23/2023"],
    ["23/02/2023"],
    ["02/23/2023", "30/02/2023"],
    [],
    ["1/31/2024", "31-1-2024"],
]
TEXTS = [
    'He said "so", twice',
    " padded ",
    "a|b",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "😀",
    "",
    None,
]
WORD_COUNTS = [
    "812",
    "812.0",
    " 7 ",
    "1,204",
    "812 words",
    "-1",
    "99999999999",
    "",
    None,
]
CATEGORY_LABELS = [
    "Machine Minds",
    " KÜNSTLICHE  intelligenz",
    "Payments",
    "shared",
    "Blockchain",
    "",
    None,
]


def build(seed: int = 7) -> dict[tables.Table, list[dict]]:
    """Generate the rows for every input table."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    return {
        tables.ARTICLE_RECORDS: rng.sample(records, len(records)),
        tables.ARTICLE_FILES: _rows_to_dicts(
            tables.ARTICLE_FILES, _generate_article_files(rng)
        ),
        tables.COMPANY_METADATA: _rows_to_dicts(
            tables.COMPANY_METADATA, [(*row, n) for n, row in enumerate(COMPANIES)]
        ),
        tables.COMPANY_FILES: _rows_to_dicts(
            tables.COMPANY_FILES, _generate_company_files()
        ),
        tables.COMPANY_ALIASES: _rows_to_dicts(tables.COMPANY_ALIASES, ALIASES),
        tables.CATEGORY_MAP: _rows_to_dicts(tables.CATEGORY_MAP, CATEGORIES),
        tables.ARTICLE_EMBEDDINGS: _rows_to_dicts(
            tables.ARTICLE_EMBEDDINGS, _generate_embeddings(rng)
        ),
        tables.SAVED_SEARCHES: _rows_to_dicts(
            tables.SAVED_SEARCHES, _generate_searches(rng)
        ),
    }


def _rows_to_dicts(table: tables.Table, rows: list[tuple]) -> list[dict]:
    return [dict(zip(table.columns, row, strict=True)) for row in rows]


def _generate_article(rng: random.Random, article_id: str | None) -> dict:
    return {
        "article_id": article_id,
        "title": rng.choice(TEXTS),
        "summary": rng.choice(TEXTS),
        "company_name": rng.choice(
            ["Veltrix Systems", *rng.choices(COMPANY_NAME_VARIANTS, k=2)]
        ),
        "published_date": rng.choice(
            ["2024-03-03"] * 14 + VALID_DATES * 2 + INVALID_DATES
        ),
        "category": rng.choice(CATEGORY_LABELS),
        "revenue": rng.choice(VALID_AMOUNTS * 4 + INVALID_AMOUNTS),
        "url": f"https://news.example/{article_id}",
        "author": rng.choice(["Ana", "ana", "Bo ", " ", None]),
        "word_count": rng.choice(WORD_COUNTS),
    }


def _generate_records(rng: random.Random) -> list[dict]:
    records = []
    for batch_index, batch_id in enumerate(BATCHES):
        articles = [
            _generate_article(rng, rng.choice(["A{}", "A{}", " A{}\t"]).format(n))
            for n in range(60 + 15 * batch_index)
        ]
        if batch_id not in CLEAN_BATCHES:
            articles += [_generate_article(rng, "A0") for _ in range(70)]
            articles += [
                _generate_article(rng, blank_id) for blank_id in (None, "", " \t") * 3
            ]
            articles += [
                {**article, "revenue": rng.choice(["$0", "-5M"])}
                for article in articles[5:15]
            ]
            articles += articles[20:23]
        articles += [
            {**_generate_article(rng, f"T{date}"), "published_date": date}
            for date in DATE_CONVENTION_HINTS[batch_index]
        ]
        for row_index, article in enumerate(articles):
            records.append(
                {
                    **article,
                    "source_file": ["again.csv", f"wire {batch_index}.csv"][
                        row_index % 2
                    ],
                    "source_row_num": row_index // 2,
                    "batch_id": batch_id,
                    "ingested_at": START_TIME
                    + timedelta(days=4 * batch_index, minutes=30 * (row_index % 2)),
                }
            )
    return records


def _generate_article_files(rng: random.Random) -> list[tuple]:
    fields = list(tables.ARTICLE_FIELDS)

    def make_csv(
        header: list[str],
        num_rows: int = 25,
        line_ending: str = "\r\n",
        **overrides: str,
    ) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(header)
        for _ in range(num_rows):
            article = {
                **_generate_article(
                    rng, rng.choice([f"F{rng.randrange(60)}"] * 9 + [" "])
                ),
                **overrides,
            }
            writer.writerow([article.pop(name, "extra") for name in header])
        return buffer.getvalue()

    ragged_rows = '\n\nF90,short\n,\n""\n \nF91,t,s,Newcomer,2023-01-01,c,$90M,u,a,1,surplus,"cells"'
    return [
        ("plain.csv", "B1", make_csv(fields, line_ending="\n")),
        (
            "_marked 100%+é.csv",
            "B1",
            "\N{BYTE ORDER MARK}" + make_csv([*reversed(fields), "edition"]),
        ),
        ("ragged.csv", "B1", make_csv(fields, line_ending="\n") + ragged_rows),
        (
            "added.csv",
            "B 2/=",
            make_csv(["Edition", "edition", "", *fields, "title", "edition"]),
        ),
        ("../header only.csv", "B 2/=", make_csv(fields, 0)),
        ("no counts.csv", "B 2/=", make_csv(["edition", *fields], word_count=" ")),
        (
            "renamed.csv",
            "B3",
            make_csv([name.replace("revenue", "arr_text") for name in fields]),
        ),
        ("innocent.csv", "B3", make_csv(fields)),
        ("retyped.csv", "B4", make_csv(fields, word_count="many")),
        ("empty.csv", "B5", ""),
        ("beside empty.csv", "B5", make_csv(fields)),
    ]


def _generate_company_files() -> list[tuple]:
    valid_json = json.dumps(
        dict(
            zip(
                tables.COMPANY_FIELDS,
                [2011, "Tromsø", 412.0, "Machine Minds", True, None],
            )
        )
    )
    extra_field_json = json.dumps(
        dict(
            zip(
                [*tables.COMPANY_FIELDS, "ceo"],
                [None, "", "5", "Payments", "true", "X", "Y"],
            )
        )
    )
    return [
        (
            "b.json",
            "B1",
            f'{{"Newcomer": {valid_json}, "veltrix systems": {valid_json}, "Newcomer": {extra_field_json}}}',
        ),
        (
            "a.json",
            "B2",
            f'{{"T\\u00e5r\\u00e9zild": {valid_json}, " ": {valid_json}, "Newcomer": {valid_json}}}',
        ),
        (
            "partial.json",
            "B2",
            '{"Orbanite": {"founded_year": 1.50}, "Nil": null, "List": [1], "": 3}',
        ),
        ("none.json", "B2", " {} "),
        ("cut.json", "B2", f'{{"Lost": {valid_json}'),
        ("trailing.json", "B3", f'{{"Lost": {valid_json}}} and more'),
        ("array.json", "B3", f'[{{"Lost": {valid_json}}}]'),
        ("empty.json", "B3", ""),
    ]


def _generate_vector(rng: random.Random, dimensions: int) -> list[float]:
    centroid = np.random.default_rng(rng.randrange(12)).normal(size=dimensions)
    noise = np.random.default_rng(rng.randrange(10**9)).normal(size=dimensions)
    return (centroid + rng.choice([0.1, 0.4]) * noise).astype("float32").tolist()


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    rows = []
    for model, dimensions in (("newsvec-2", 384), ("newsvec-1", 6)):
        shared_vector = _generate_vector(rng, dimensions)
        invalid_vectors = [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [float("nan"), 1.0],
            [1.0, float("-inf")],
        ]
        for _ in range(150):
            edge_cases = [
                rng.choice(invalid_vectors),
                _generate_vector(rng, 3),
                [2 * x for x in shared_vector],
                [-x for x in shared_vector],
            ]
            vector = rng.choice(
                [shared_vector] * 4
                + [_generate_vector(rng, dimensions)] * 6
                + [rng.choice(edge_cases)] * 2
            )
            rows.append(
                (
                    f"A{rng.randrange(130)}",
                    model,
                    START_TIME + timedelta(hours=2 * len(rows)),
                    vector,
                )
            )
    rows.append(("A1", "lonely", START_TIME + timedelta(hours=168), [1.0]))
    rows.append(
        ("A1", "lonely", START_TIME + timedelta(hours=168, microseconds=1), [2.0])
    )
    return rows + rows[::7]


def _generate_searches(rng: random.Random) -> list[tuple]:
    null_filters = dict.fromkeys(
        ["category_code", "year_min", "year_max", "min_arr_usd"]
    )
    filter_cases = [
        {"category_code": "AI_ML"},
        {"year_min": 2023, "year_max": 2024},
        {"min_arr_usd": 50_000_000},
        {},
    ]
    searches = [
        ("newsvec-2", _generate_vector(rng, 384), null_filters | filters, 40)
        for filters in filter_cases
    ]
    searches += [
        ("newsvec-1", _generate_vector(rng, 6), None, top_k)
        for top_k in (None, 0, -1, 1, 10**9)
    ]
    searches += [
        ("newsvec-2", vector, None, 3)
        for vector in (None, [0.0] * 384, _generate_vector(rng, 3), [1.0])
    ]
    searches += [("retired", _generate_vector(rng, 6), None, 3)]
    return [(search_id, *search) for search_id, search in enumerate(searches)]
