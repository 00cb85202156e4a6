"""Standard-library reference parsers for delivered files, used to verify the Spark readers."""

import csv
import io
import json
import re

from ledgerline import tables
from tests.support import read_rows


def read_csv_files(data_dir: str) -> list[tuple[dict, list[str], list[dict]]]:
    """Return each article file with its header and its records keyed by column name."""
    parsed = []
    for file in read_rows(data_dir, tables.ARTICLE_FILES):
        text = io.StringIO(
            file["file_text"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *lines = [line for line in csv.reader(text) if line] or [[]]
        padded = [line + [""] * len(header) for line in lines]
        parsed.append(
            (
                file,
                header,
                [
                    {name: line[header.index(name)] for name in header}
                    for line in padded
                ],
            )
        )
    return parsed


def expected_bronze_articles(data_dir: str) -> list[dict]:
    """Return the expected bronze article rows, excluding the ingestion timestamp."""
    return [
        {
            **{name: record.get(name) for name in tables.ARTICLE_FIELDS},
            "source_file": file["file_name"],
            "batch_id": file["batch_id"],
            "source_row_num": row_num,
        }
        for file, _, records in read_csv_files(data_dir)
        for row_num, record in enumerate(records)
    ]


def expected_file_checks(data_dir: str) -> list[dict]:
    """Return the expected schema validation result for each article file."""
    checks = []
    for file, header, records in read_csv_files(data_dir):
        counts = [
            text for record in records if (text := record.get("word_count", "").strip())
        ]
        valid_counts = [
            text for text in counts if re.fullmatch(r"[+-]?\d{1,9}(\.0*)?", text)
        ]
        missing = set(tables.ARTICLE_FIELDS) - set(header)
        added = set(header) - set(tables.ARTICLE_FIELDS)
        type_changed = bool(counts) and not valid_counts
        checks.append(
            {
                "file_name": file["file_name"],
                "batch_id": file["batch_id"],
                "missing_columns": ",".join(sorted(missing)) or None,
                "added_columns": ",".join(sorted(added)) or None,
                "word_count_retyped": type_changed,
                "record_count": len(records),
                "file_ok": not missing and not type_changed,
            }
        )
    rejected = {check["batch_id"] for check in checks if not check["file_ok"]}
    return [
        {**check, "batch_accepted": check["batch_id"] not in rejected}
        for check in checks
    ]


def read_json_files(data_dir: str) -> list[tuple[dict, dict | None]]:
    """Return each company file with its parsed content, or None if it is not a JSON object."""
    parsed = []
    for file in read_rows(data_dir, tables.COMPANY_FILES):
        try:
            content = json.loads(file["file_text"], parse_float=str)
        except json.JSONDecodeError:
            content = None
        parsed.append((file, content if isinstance(content, dict) else None))
    return parsed


def expected_bronze_companies(data_dir: str) -> list[dict]:
    """Return the expected bronze company rows, excluding the ingestion timestamp."""
    rows = []
    for file, content in read_json_files(data_dir):
        for row_num, (name, entry) in enumerate((content or {}).items()):
            fields = entry if isinstance(entry, dict) else {}
            rows.append(
                {
                    "company_name": name,
                    **{
                        key: None if fields.get(key) is None else str(fields[key])
                        for key in tables.COMPANY_FIELDS
                    },
                    "missing_fields": ",".join(
                        sorted(set(tables.COMPANY_FIELDS) - set(fields))
                    )
                    or None,
                    "source_file": file["file_name"],
                    "source_row_num": row_num,
                    "batch_id": file["batch_id"],
                }
            )
    return rows


def expected_delivered_companies(data_dir: str) -> list[dict]:
    """Return complete, named entries in arrival order, numbered to sort after any company list."""
    valid_rows = [
        row
        for row in expected_bronze_companies(data_dir)
        if not row["missing_fields"] and row["company_name"].strip()
    ]
    valid_rows.sort(key=lambda row: [row[name] for name in tables.ARRIVAL_ORDER])
    return [
        {**row, "source_row_num": 10**12 + index}
        for index, row in enumerate(valid_rows)
    ]
