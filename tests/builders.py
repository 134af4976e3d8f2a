"""Builders for small test source tables. Timestamps and amounts may be given as strings."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook.sources.schemas import SCHEMAS


def order(
    order_id,
    purchased="2018-07-01 12:00:00",
    status="delivered",
    customer=None,
    approved=None,
    handed_over=None,
    arrived=None,
    promised=None,
) -> tuple:
    return (
        order_id,
        customer,
        status,
        purchased,
        approved,
        handed_over,
        arrived,
        promised,
    )


def item(
    order_id, number=1, product="p", seller="s", limit=None, price="10", freight="1"
) -> tuple:
    return (order_id, number, product, seller, limit, price, freight)


def make_point(zip_prefix, city, lat=-20.0, lng=-45.0, state="SP") -> tuple:
    return (zip_prefix, lat, lng, city, state)


def update(update_id: int, state: tuple, changed_at, received_at=None) -> tuple:
    """Build an update row that sets an order to ``state``, a tuple built with ``order``."""
    return (update_id, *state, changed_at, received_at or changed_at)


def make_file_lines(path: str, *lines: str | None) -> list[tuple]:
    return [(path, line_no, line) for line_no, line in enumerate(lines, start=1)]


def csv_header(table: str) -> str:
    return ",".join(SCHEMAS[table].names)


def add_file(source_dir: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file containing ``rows`` to a table in ``source_dir``."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        {f.name: _coerce_value(value, f.type) for f, value in zip(schema, row)}
        for row in rows
    ]
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_sources(source_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables; those not given are empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        add_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def read_sources(source_dir: str) -> dict[str, list[tuple]]:
    """Read all source tables in the format accepted by ``write_sources``."""
    tables = {
        name: pq.read_table(Path(source_dir, f"{name}.parquet")) for name in SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in t.to_pylist()]
        for name, t in tables.items()
    }


def _coerce_value(value, data_type: pa.DataType):
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_decimal(data_type):
        return Decimal(value)
    return value
