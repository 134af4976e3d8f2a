"""Tests for reading CSV sources and for reading landing folders as lines or tables."""

import csv
from itertools import chain
from pathlib import Path

import pytest
from stallbook.plans import analyst
from stallbook.sources.catalog import SourceError, Sources
from stallbook.sources.landing import read_lines
from stallbook.sources.schemas import SCHEMAS
from tests.builders import make_file_lines, csv_header, read_sources
from tests.comparison import assert_same_rows

EXPORT_PATHS = {
    "shop_orders": "acme_orders_dataset.csv",
    "order_items": "deep/down/acme_order_items_dataset.csv",
    "sellers": "sellers.csv",
    "shop_customers": "shop_customers.csv/part-0.csv",
    "products": "acme_products_dataset.csv",
    "category_translation": "acme_category_name_translation.csv",
    "geolocation": "geolocation_dataset_2.csv",
}


def _write_file(folder: Path, relative_path: str, text: str) -> None:
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (folder / relative_path).write_bytes(text.encode())


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory, small_dir) -> str:
    """Write the small tables as CSV with a BOM, reversed column order and an extra column."""
    folder = tmp_path_factory.mktemp("csv")
    tables = read_sources(small_dir)
    for table, relative_path in EXPORT_PATHS.items():
        _write_file(folder, relative_path, "")
        with open(
            folder / relative_path, "w", newline="", encoding="utf-8-sig"
        ) as file:
            rows = [SCHEMAS[table].names, *tables[table]]
            csv.writer(file).writerows([*reversed(row), "extra"] for row in rows)
    return str(folder)


def test_csv_source_unions_files_and_preserves_leading_zeros_quotes_and_commas(
    spark, tmp_path
):
    _write_file(
        tmp_path,
        "sellers.csv",
        f'{csv_header("sellers")}\ns1,01037,"sao ""x"" paulo",SP\n',
    )
    _write_file(
        tmp_path,
        "b/sellers_dataset_2.csv",
        f'{csv_header("sellers").upper()}\ns2,,"a,b\\",\n',
    )
    _write_file(tmp_path, "sellers.csv.bak", f"{csv_header('sellers')}\nstale,,,\n")
    assert_same_rows(
        Sources(spark, tmp_path).sellers.collect(),
        [("s1", "01037", 'sao "x" paulo', "SP"), ("s2", None, "a,b\\", None)],
    )


def test_missing_ambiguous_and_incomplete_sources_raise_descriptive_errors(
    spark, tmp_path
):
    _write_file(tmp_path, "sellers.csv", "seller_id,seller_city\n")
    _write_file(tmp_path, "a_products.csv", csv_header("products"))
    _write_file(tmp_path, "b_products.csv", csv_header("products"))
    expected_errors = {
        "sellers": "lacks the columns seller_zip_code_prefix, seller_state",
        "products": "could be any of a_products, b_products",
        "geolocation": "no Parquet table or CSV file for geolocation",
    }
    for table, message in expected_errors.items():
        with pytest.raises(SourceError, match=message):
            Sources(spark, tmp_path).table(table)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    files = {
        "big.csv": [f"line {n}" * (n % 4) + "\r" * (n % 2) for n in range(3000)],
        "a b+c%/small.csv": ["one", "", "três"],
    }
    for name, lines in files.items():
        _write_file(tmp_path, name, "".join(f"{line}\n" for line in lines))
    _write_file(tmp_path, "notes.txt", "skipped\n")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = [
        make_file_lines(f"file:{tmp_path}/{name}", *lines)
        for name, lines in files.items()
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).collect(), chain(*expected))


def test_run_sql_can_query_any_csv_file_in_source_folder(spark, tmp_path):
    _write_file(tmp_path, "acme_reviews_dataset.csv", "order_id,score\no1,5\no2,2\n")
    statement = "SELECT sum(score) FROM ACME_REVIEWS"
    result_df = analyst.run_sql(
        spark, str(tmp_path), statement=statement, all_files=True
    )
    assert result_df.collect() == [(7,)]
