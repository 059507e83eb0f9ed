"""Small drop tables and load specs that the tests share."""

import datetime as dt

from sheetloom.operators.specs import LoadSpec


def drops_frame(spark, books, paths=None, received=None, modified=None, senders=None):
    """A drop table of workbook bytes, one row per book."""
    rows = []
    for i, content in enumerate(books):
        base = dt.datetime(2026, 1, 1) + dt.timedelta(days=i)
        rows.append(
            (
                1000 + i,
                (paths or {}).get(i, f"drops/book {i}.xlsx"),
                (modified or {}).get(i, base),
                (received or {}).get(i, base + dt.timedelta(hours=1)),
                len(content),
                bytearray(content),
                (senders or {}).get(i, "UW"),
            )
        )
    return spark.createDataFrame(
        rows,
        "drop_id bigint, path string, modified timestamp, received_at timestamp, length bigint, content binary, sender string",
    )


def specs():
    return [
        LoadSpec(1, "discount", 3, (7, 8, 9, 10, 11), (1, 3, 4), "discount", 1, 1),
        LoadSpec(3, "pro_list", 4, (5,), (), "pro_list", 3, 2),
        LoadSpec(2, "highage", 3, (4, 5, 6), (1, 2), "highage", 2, 3),
    ]
