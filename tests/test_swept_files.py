"""A sweep parses small files in the task that reads them and shuffles only large files."""

from unittest.mock import patch

from ledgerline import tables
from ledgerline.jobs import sweep
from ledgerline.queries import common


def test_only_records_from_large_files_are_shuffled(
    spark, warehouse, odd_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    row_counts = {"empty.csv": 0, "small.csv": 30, "large.csv": 200}
    inbox.mkdir()
    for name, count in row_counts.items():
        (inbox / name).write_text(
            "article_id\n" + "".join(f"{name}{n}\n" for n in range(count))
        )
    dataframe_cls = type(spark.range(0))
    original_hint = dataframe_cls.hint
    shuffled_counts = []

    def counting_wrapper(df, *args):
        if "record" in df.columns:
            shuffled_counts.append(df.count())
        return original_hint(df, *args)

    size_limit_patch = patch.object(sweep, "ONE_TASK_BYTES", 1000, create=True)
    with size_limit_patch, patch.object(dataframe_cls, "hint", counting_wrapper):
        sweep.sweep(
            warehouse, str(inbox), common.load_master_data(spark, odd_dir), "B1"
        )
    bronze_df = warehouse.read(tables.BRONZE_ARTICLES)
    actual = bronze_df.select("source_file", "source_row_num", "article_id").collect()
    expected = [
        (name, n, f"{name}{n}")
        for name, count in row_counts.items()
        for n in range(count)
    ]
    assert sorted(actual) == sorted(expected)
    assert shuffled_counts == [200]
