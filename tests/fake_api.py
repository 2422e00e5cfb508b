"""A stand-in for the paged API that serves JSON pages from files (made up for the tests)."""

from __future__ import annotations

import json
import os


def write_table(root: str, table: str, year: int, n: int) -> None:
    records = [{"COUNTRY_FK": f"C{i:06d}", "YEAR": year, "POP_SOURCE_FK": "UNPD2022", "GENDER_FK": "BOTH",
                "POP_TYPE_FK": "SURVIVING_INFANT", "VALUE": float(i), "META": {"SOURCE": "t", "REVISION": 1}}
               for i in range(n)]
    with open(os.path.join(root, f"{table}_{year}.json"), "w") as f:
        json.dump(records, f)


def fetch_until_broken(table: str, year: int, skip: int, top: int, root: str = ""):
    """Notes each request in ``root/requests``.  The first for each page fails; while ``root/broken`` exists, 2021 always does."""
    name = f"{table} {year} {skip}\n"
    with open(os.path.join(root, "requests"), "a+") as log:
        log.seek(0)
        first = name not in log.readlines()
        log.write(name)
    if first or (year == 2021 and os.path.exists(os.path.join(root, "broken"))):
        return 503, None
    if not os.path.exists(os.path.join(root, f"{table}_{year}.json")):
        return 200, json.dumps({"value": []})
    return fetch(table, year, skip, top, root)


def fetch(table: str, year: int, skip: int, top: int, root: str = ""):
    path = os.path.join(root, f"{table}_{year}.json")
    with open(path) as f:
        records = json.load(f)
    return 200, json.dumps({"value": records[skip:skip + top]})
