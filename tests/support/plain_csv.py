"""Character-by-character reference parser for the storefront CSV dialect, used to verify the library's expressions."""

import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

from starmill.schema import ORDERS, REAL, SOURCES, TEXT, TIME, Source
from starmill.sources.csv_format import NULL_TOKENS


def split(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text and return its records and whether it has an unterminated quote."""
    records = []
    fields = []
    field = ""
    state = "start"
    for character in text.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else ("quoted", field + character)
            )
        elif character == '"' and state in ("start", "closed"):
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character in "\r\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            state, field = "plain", field + character
    return records, state == "quoted"


def read_file(file: dict, lenient: bool = False) -> tuple[str, list[dict | None]]:
    """Return a landing file's status and its records as dicts of raw strings. Records with extra fields are None."""
    if file["content"] is None:
        return "missing", []
    records, has_unclosed_quote = split(file["content"])
    if not records and not has_unclosed_quote:
        return "empty", []
    source = SOURCES.get(file["source_name"])
    if (
        has_unclosed_quote
        or source is None
        or sorted(records[0]) != sorted(source.columns)
    ):
        return "malformed", []
    header, *records = records
    rows = [
        (
            dict.fromkeys(header)
            | {
                name: text
                for name, text in zip(header, fields)
                if text not in NULL_TOKENS
            }
            if len(fields) <= len(header)
            else None
        )
        for fields in records
    ]
    if None in rows and not lenient:
        return "malformed", []
    return ("ok" if rows else "empty"), rows


def parse_value(text: str | None, dtype: str):
    if text is None or dtype == TEXT:
        return text
    if dtype == TIME:
        return _parse_timestamp(text)
    if re.fullmatch(r"-?[0-9]{1,18}" + (r"(\.[0-9]+)?" if dtype == REAL else ""), text):
        return float(text) if dtype == REAL else int(text)
    return None


def typed_records(files: list[dict], source: Source) -> Iterator[dict]:
    """Yield typed records from a source's valid files in arrival order, with ``file_seq`` and ``record_no``."""
    for file in sorted(files, key=lambda f: f["file_seq"]):
        if file["source_name"] == source.name:
            for record_no, record in enumerate(read_file(file)[1], 1):
                values = {
                    name: parse_value(record[name], dtype)
                    for name, dtype in source.columns.items()
                }
                yield {"file_seq": file["file_seq"], "record_no": record_no, **values}


def first_records(files: list[dict], source: Source) -> dict[tuple, dict]:
    """Return a source's first record for each key, skipping records with null IDs."""
    first_by_key = {}
    for record in typed_records(files, source):
        if all(record[column] is not None for column in source.ids):
            first_by_key.setdefault(
                tuple(record[column] for column in source.key), record
            )
    return first_by_key


def order_table(files: list[dict]) -> list[tuple]:
    """Return the first record for each order, with its delivery days and ``file_seq`` appended."""
    rows = []
    for order in first_records(files, ORDERS).values():
        purchased_at = order["order_purchase_timestamp"]
        delivered_at = order["order_delivered_customer_date"]
        delivery_days = (
            (delivered_at - purchased_at).days
            if purchased_at and delivered_at
            else None
        )
        rows.append(
            (
                *(order[column] for column in ORDERS.columns),
                delivery_days,
                order["file_seq"],
            )
        )
    return sorted(rows)


def file_lineage(files: list[dict]) -> list[tuple]:
    """Return each file's ``file_seq``, source, status, record count and count of rows loaded into an empty warehouse."""
    records_by_source = {
        name: first_records(files, source) for name, source in SOURCES.items()
    }
    for name, normalize_key in {
        "geolocation": str,
        "categories": lambda text: text.strip().lower(),
    }.items():
        [id_column], records_by_source[name] = SOURCES[name].ids, {}
        for record in typed_records(files, SOURCES[name]):
            if record[id_column] is not None:
                records_by_source[name].setdefault(
                    normalize_key(record[id_column]), record
                )

    def is_valid_fk(
        parent_source: str, key: str | None, nullable: bool = False
    ) -> bool:
        return (key,) in records_by_source[parent_source] or (nullable and key is None)

    validation_rules = [
        (
            "orders",
            lambda row: row["order_purchase_timestamp"]
            and is_valid_fk("customers", row["customer_id"], True),
        ),
        ("order_reviews", lambda row: is_valid_fk("orders", row["order_id"])),
        ("order_payments", lambda row: is_valid_fk("orders", row["order_id"])),
        (
            "order_items",
            lambda row: is_valid_fk("orders", row["order_id"])
            and is_valid_fk("products", row["product_id"]),
        ),
        ("order_items", lambda row: is_valid_fk("sellers", row["seller_id"], True)),
    ]
    for name, is_valid in validation_rules:
        records_by_source[name] = {
            key: record
            for key, record in records_by_source[name].items()
            if is_valid(record)
        }
    loaded_counts = Counter(
        record["file_seq"]
        for records in records_by_source.values()
        for record in records.values()
    )
    return sorted(
        (
            file["file_seq"],
            file["source_name"],
            status,
            len(records),
            loaded_counts[file["file_seq"]],
        )
        for file, (status, records) in zip(files, map(read_file, files))
    )


def _parse_timestamp(text: str) -> datetime | None:
    format_mask = re.sub("[0-9]", "0", text).replace("T", " ")
    if not (
        "0000-00-00 00:00:00.000000".startswith(format_mask)
        and len(format_mask) in (10, 16, 19, *range(21, 27))
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if 1678 <= timestamp.year <= 2261 and text[11:13] != "24" else None
