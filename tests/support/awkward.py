"""Generate small random extracts with frequent data quality issues of every kind. All names and text are synthetic.

IDs have low cardinality, which produces duplicate keys and orphaned foreign keys. Load numbers have gaps, and
neither they nor the physical row order follow ``row_seq``.
"""

import math
from datetime import datetime, timedelta
from random import Random

from starmill.schema import ORDER_PAYMENTS, REAL, SOURCES, TIME, WHOLE, Source

LOADS = (-1, 2, 7, 10)
ROW_COUNTS = {
    "categories": 30,
    "customers": 130,
    "geolocation": 300,
    "order_items": 600,
    "order_payments": 200,
    "order_reviews": 200,
    "orders": 260,
    "products": 60,
    "sellers": 25,
}
ID_COUNTS = {
    "customer_id": 70,
    "customer_unique_id": 80,
    "order_id": 110,
    "product_id": 25,
    "review_id": 90,
    "seller_id": 12,
}

CITIES = [
    "São Tel",
    "Sa\N{COMBINING TILDE}o Tel",
    " SAO TEL\t",
    "sao tell",
    "ﬁvan",
    "Fivan",
    "ｚulem\xa0",
    "zulém",
]
CITIES += ["", " ", "東京", "😀", "\N{REPLACEMENT CHARACTER}"]
STATES = ["KE", "ke", " ke", "KE\N{EM SPACE}", "zi", ""]
ZIPS = ["01037", "1037", "22222", "33333", "44444", "55555", ""]
CATEGORIES = ["lamps", "Lamps", " lamps ", "kites", "drums", "unknown", "café", ""]
COMMENTS = [
    "",
    " \N{IDEOGRAPHIC SPACE}",
    "dal zar",
    'Dal, "ok"\nzar\\',
    "bú sev 📦",
    "NA",
]
EDGE_CASE_AMOUNTS = [math.nan, 0.0, -0.0, -12.5, 0.125, -0.125, 10.0, 10.0, 3e12]
INVALID_TIMESTAMPS = ["", "soon", " 2023-01-05", "2023-01-05\n", "2023-01-05T10:00Z"]
INVALID_TIMESTAMPS += ["2023-02-30", "2023-01-05 24:00", "1677-12-31"]
TIMESTAMP_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
]
CHOICES = {
    "order_status": [
        "delivered",
        "delivered",
        "shipped",
        "canceled",
        "unavailable",
        "Delivered",
    ],
    "payment_type": ["wallet", "WALLET", " wallet", "voucher"],
    "product_category_name": CATEGORIES,
    "product_category_name_english": ["light", " Light", "toys", "untranslated"],
    "review_comment_title": COMMENTS,
    "review_comment_message": COMMENTS,
    "review_score": [0, 1, 2, 3, 4, 5, 5, 10, 2**40],
    "order_item_id": [1, 2, 3, 4],
    "payment_sequential": [0, 1, 2],
}
EDGE_CASE_FIELDS = [
    "NA",
    '"NULL"',
    " NA",
    "1e3",
    "+4",
    "1.",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "9" * 19,
]
EDGE_CASE_FIELDS += ['a"b', '"a"b"c', '"x,y"', '"l1\r\nl2"', '""', '""""', "a\\"]


def generate_edge_case_extract(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    extract = {}
    for name, source in SOURCES.items():
        row_seqs = rng.sample(range(-50, 5000), ROW_COUNTS[name])
        rows = [
            {
                "row_seq": row_seq,
                "load_no": rng.choice(LOADS),
                **_random_record(rng, source),
            }
            for row_seq in row_seqs
        ]
        resent_rows = [
            {**row, "row_seq": 5000 + i}
            for i, row in enumerate(rng.sample(rows, len(rows) // 10))
        ]
        exact_duplicates = rng.sample(rows, 20) if source is ORDER_PAYMENTS else []
        extract[name] = resent_rows + rows + exact_duplicates
    return extract


def generate_edge_case_files(seed: int, num_files: int = 400) -> list[dict]:
    rng = Random(seed)
    files = []
    for file_seq in rng.sample(range(10 * num_files), num_files):
        source = rng.choice(list(SOURCES.values()))
        source_name = source.name if rng.random() > 0.03 else source.name.upper()
        metadata = {
            "file_seq": file_seq,
            "drop_id": rng.randrange(12),
            "source_name": source_name,
        }
        files.append({**metadata, "content": _random_file_content(rng, source)})
    return files


def _random_record(rng: Random, source: Source) -> dict:
    columns = source.columns.items()
    return {
        name: _random_value(rng, name, dtype) if rng.random() > 0.08 else None
        for name, dtype in columns
    }


def _random_value(rng: Random, column: str, dtype: str):
    if column in ID_COUNTS:
        return (
            f"{column[0]}{id_number}"
            if (id_number := rng.randrange(ID_COUNTS[column]))
            else ""
        )
    if column in CHOICES:
        return rng.choice(CHOICES[column])
    if dtype == TIME:
        timestamp = datetime(2023, 9, 10) + timedelta(days=rng.uniform(0, 110))
        return (
            timestamp.strftime(rng.choice(TIMESTAMP_FORMATS))
            if rng.random() > 0.1
            else rng.choice(INVALID_TIMESTAMPS)
        )
    if column.endswith(("_lat", "_lng")):
        return (
            rng.gauss(-20, 0.6)
            if rng.random() > 0.1
            else rng.choice([math.nan, 0.0, 90.0, -180.0, 999.0])
        )
    if dtype == REAL:
        return (
            round(rng.uniform(1, 300), 2)
            if rng.random() > 0.3
            else rng.choice(EDGE_CASE_AMOUNTS)
        )
    if dtype == WHOLE:
        return rng.randrange(-1, 40)
    return rng.choice(
        {"city": CITIES, "state": STATES, "prefix": ZIPS}[column.rpartition("_")[2]]
    )


def _random_file_content(rng: Random, source: Source) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", "\N{BYTE ORDER MARK}", "\r\n\n", " "])
    header = rng.sample(list(source.columns), len(source.columns))
    records = [[rng.choice([name, f'"{name}"']) for name in header]]
    for _ in range(rng.choice([0, 1, 4, 12])):
        record = _random_record(rng, source)
        records.append([_random_csv_field(rng, record[name]) for name in header])
    for fields in records:
        corruption_draw = rng.random()
        if corruption_draw < 0.03:
            fields.append(rng.choice(["", "extra", fields[0]]))
        elif corruption_draw < 0.08:
            del fields[rng.randrange(len(fields)) :]
    text = "".join(
        ",".join(fields) + rng.choice(["\n", "\r\n", "\r", "\n\n"])
        for fields in records
    )
    text = rng.choices(
        [text, text.rstrip("\r\n"), text + '"cut ""off'], weights=[10, 9, 1]
    )[0]
    return rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n"]) + text


def _random_csv_field(rng: Random, value) -> str:
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_FIELDS)
    text = "" if value is None else str(value)
    needs_quotes = any(character in text for character in ',"\r\n')
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.2
        else text
    )
