"""Builders for small raw tick tables used across tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "src_path string, line_no long, times string, type string, value double, "
    "size long, condcode string, arrived_at timestamp_ntz"
)

ARRIVAL = dt.datetime(2020, 4, 13, 18, 0, 0)


def raw_frame(spark, files: dict, arrival: dt.datetime = ARRIVAL):
    """``files`` maps a ticker to a list of (times, type, value, size) in file order;
    each becomes the file data/<ticker>/2020-04-13.csv delivered at ``arrival``."""
    rows = []
    for ticker, lines in files.items():
        path = f"data/{ticker}/2020-04-13.csv"
        for i, (times, typ, value, size) in enumerate(lines):
            rows.append((path, i, times, typ, value, size, None, arrival))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def day(t: str) -> str:
    return f"2020-04-13 {t}"


# The main golden file: edge ticks, a tie, an unknown type, backfill, and
# extremes that never reach a bar.
MAIN_FILE = [
    (day("09:30:12"), "TRADE", 100.0, 10),
    (day("09:30:15"), "TRADE", 105.0, 5),
    (day("09:30:20"), "TRADE", 101.0, 20),
    (day("09:30:20"), "ASK", 101.5, 3),
    (day("09:30:21"), "BID", 100.5, 4),
    (day("09:30:45"), "TRADE", 99.0, 15),
    (day("09:30:45"), "TRADE", 99.5, 10),
    (day("09:30:50"), "OTHER", 1.0, 999),
    (day("09:31:00"), "ASK", 100.0, 2),
    (day("09:31:01"), "TRADE", 102.0, 40),
]

EDGE_FILES = {
    "BBB": [(day("08:30:05"), "TRADE", 50.0, 1), (day("15:00:00"), "TRADE", 51.0, 2)],
    "CCC": [(day("09:30:00"), "TRADE", 20.0, 1), (day("16:00:25"), "TRADE", 21.0, 1)],
    "DDD": [(day("10:00:00"), "ASK", 7.0, 1)],
    "EEE": [(day("09:30:00"), "TRADE", 10.0, 1), (day("15:59:55"), "TRADE", 12.0, 1), (day("16:03:00"), "ASK", 13.0, 1)],
    "FFF": [(day("08:00:00"), "TRADE", 5.0, 1)],
    "HHH": [(day("09:30:01"), "TRADE", 30.0, 1), (day("09:30:02"), "TRADE", 31.0, None), (day("09:30:03"), "TRADE", None, 2)],
    "III": [(day("09:30:25"), "TRADE", 41.0, 1), (day("09:30:05"), "TRADE", 40.0, 2)],
}
