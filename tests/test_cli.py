"""End-to-end CLI tests using synthetic companies and articles."""

import json
import re
from pathlib import Path

import pytest

from ledgerline import tables
from ledgerline.cli import main

ARTICLES_CSV = """\
article_id,title,summary,company_name,published_date,category,revenue,url,author,word_count
N1,Veltrix grows,"Up, again",Veltrix Inc.,02/23/2023,ML,$80M,https://news.example/1,Ana,300
N2,Veltrix again,,No,"March 1, 2024",Cloud,USD 95M,https://news.example/2,,
"""
COMPANIES = {
    "Veltrix": dict(
        zip(tables.COMPANY_FIELDS, [2006, "Oslo", 12000, "Cloud", False, None])
    )
}
CONFIG_FILES = {
    "company_aliases.yaml": "No: Veltrix",
    "category_map.yaml": "AI_ML: [ML]\nCLOUD: [Cloud]",
}


@pytest.fixture
def folders(spark, tmp_path):
    files = {
        "news.csv": ARTICLES_CSV,
        "firms.json": json.dumps(COMPANIES),
        **CONFIG_FILES,
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return ["--config", str(tmp_path), "--output", str(tmp_path / "out")]


def run(input_dir: Path, *options: str) -> None:
    main(
        [
            "run",
            "--articles",
            f"{input_dir}/news.csv",
            "--companies",
            f"{input_dir}/firms.json",
            *options,
        ]
    )


def read_exports(base_dir: Path, export_number: int) -> dict[str, str]:
    return {
        part_file.parent.name: part_file.read_text()
        for part_file in base_dir.glob(
            f"out/exports/export-{export_number:06d}/*/*.csv"
        )
    }


def test_run_generates_batch_id_and_honors_skip_warehouse(folders, tmp_path):
    run(tmp_path, *folders, "--skip-warehouse")
    assert set(read_exports(tmp_path, 1)) == {
        table.name for table in tables.GOLD_TABLES
    }
    assert re.search(
        r",BATCH_\d{8}T\d{6}\n", read_exports(tmp_path, 1)["fact_arr_observation"]
    )
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["top", *folders[2:]])
