"""Small made-up landing files for the load tests."""

import os

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"

# Made-up shop events with dirty values: zone suffixes, a repeated line, a
# leading-zero id, empty fields, a quoted brand with a comma, a bad time, a bad
# price and a short line.
DIRTY_LINES = [
    "2024-01-31 14:59:59 UTC,view,1001,2000000000000000001,home.lamp,acme,19.99,501,s-1",
    "2024-01-31 15:00:00 UTC,cart,007,2000000000000000002,,,0.00,501,s-1",
    "2024-01-31 15:00:00 UTC,cart,007,2000000000000000002,,,0.00,501,s-1",
    '2024-01-31 23:59:59 UTC,purchase,1003,2000000000000000003,home.desk,"상표, Inc",250.50,502,s-2',
    "junk,view,1004,2000000000000000004,home.rug,acme,5.00,503,s-3",
    "2024-01-31 10:00:00 UTC,view,1005,2000000000000000005,home.rug,acme,oops,503,s-3",
    "2024-01-31 11:00:00 UTC,view,1006",
]


def write_file(folder: str, name: str, header: str | None, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        if header is not None:
            out.write(header + "\n")
        for line in lines:
            out.write(line + "\n")
    return path


def reorder(header: str, lines: list[str], names: list[str]) -> tuple[str, list[str]]:
    """Rewrite simple (unquoted) lines with their columns in another order."""
    cols = header.split(",")
    out = []
    for line in lines:
        fields = dict(zip(cols, line.split(",")))
        out.append(",".join(fields.get(n, "") for n in names))
    return ",".join(names), out


def event_line(ts: str, user: str = "501", price: str = "1.00", product: str = "1") -> str:
    return f"{ts},view,{product},2000000000000000001,home.lamp,acme,{price},{user},s-{user}"
