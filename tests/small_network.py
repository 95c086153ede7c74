"""A hand-written network covering the drop rules and text quirks.

All names, codes and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from flightnet import schemas

N = "\\N"

COUNTRIES = [
    ("Arden", "AR", "AD"),
    ("Borin", "BO", "B1"),
    ("Borin", "BO", "B2"),
    ("Cap d\\'Or, North", N, ""),
    ("Empty Isle", "NA", "EI"),
]

AIRLINES = [
    (1, "Unknown", N, "", "", "", N, "Y"),
    (2, "Private flight", N, "", "", "", "", "Y"),
    (10, "Arden Air", N, "AA", "ARD", "ARDEN", "Arden", "Y"),
    (11, "Arden Old", "Oldie", "AO", "AOL", "", "Arden", "N"),
    (12, "Lower Case", N, "LC", "LWC", "", "Arden", "y"),
    (13, "Stateless", N, "", "STL", "", "", "Y"),
    (14, "Lost Air", N, "LS", "LST", "", "Nowhere", "Y"),
    (15, "Null Air", N, "", "NUL", "", N, "Y"),
]

AIRPORTS = [
    (1, "Alpha", "Springfield", "Arden", "AAA", "AAAA", "10.5", "20.5", "100", "1", "U", "Etc/UTC"),
    (2, 'Bravo "B"', "Springfield", "Borin", "BBB", "BBBB", "-11.25", "21", "-5", "5.5", "U", "Etc/UTC"),
    (3, "O'Neil", "Cove", "Cap d'Or, North", "CCC", "CCCC", "12", "22", "0", N, N, N),
    (4, "Délta", "Dale", "Arden", "DDD", "DDDD", "13", "23", "40", "1", "U", "Etc/UTC"),
    (5, "Echo", "End", "Borin", "EEE", "EEEE", "14", "24", "50", "1", "U", "Etc/UTC"),
    (6, "Foxtrot", "Far", "Arden", N, "FFFF", "15", "25", "60", "1", "U", "Etc/UTC"),
    (7, "Golf", "Gap", "Borin", "GGG", N, "16", "26", "70", "1", "U", "Etc/UTC"),
    (8, "Hotel", "Hill", "Nowhere", "HHH", "HHHH", "17", "27", "80", "1", "U", "Etc/UTC"),
    (9, "Iris", "Inlet", "Arden", "III", "IIII", "18", "28", "high", "1", "U", "Etc/UTC"),
]

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)

ROUTES = [
    ("AA", 10, "AAA", 1, "BBB", 2, "", 0, "738"),
    ("AA", 10, "AAA", 1, "BBB", 2, "", 0, "738"),
    ("AA", 10, "AAA", 1, "CCC", 3, "Y", 0, "320 319"),
    ("AA", 10, "BBB", 2, "DDD", 4, "", 1, "738"),
    ("ZZ", None, "CCC", 3, "DDD", 4, "Y", 0, "738"),
    ("AA", 10, "DDD", 4, "AAA", 1, "", 0, "738"),
    ("AA", 10, "DDD", 4, "EEE", 5, "", 0, ""),
    ("AA", 10, "DDD", 4, "DDD", 4, "", 0, "738"),
    ("AA", 10, "AAA", 1, "GGG", 7, "", 0, "738"),
    ("AA", 10, "XXX", None, "AAA", 1, "Y", 1, "738"),
    ("AA", 10, "AAA", 1, "HHH", 8, "", 0, "738"),
    ("LS", 14, "AAA", 1, "DDD", 4, "", 0, "738"),
    ("AA", 10, "AAA", 1, None, None, None, None, None),
]

# The two identical lines above share a timestamp, as copies do.
STAMPS = [T0, T0] + [T0 + dt.timedelta(minutes=i) for i in range(2, len(ROUTES))]


def write_small_network(spark, folder: str) -> str:
    """Write the four feeds as Parquet under ``folder`` and return it."""
    rows = {
        "country_feed": (COUNTRIES, schemas.COUNTRY_FEED),
        "airline_feed": (AIRLINES, schemas.AIRLINE_FEED),
        "airport_feed": (AIRPORTS, schemas.AIRPORT_FEED),
        "route_feed": ([r + (t,) for r, t in zip(ROUTES, STAMPS)], schemas.ROUTE_FEED),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    requests = [
        (1, "AAAA", "DDDD", None, T0),
        (2, "AAAA", "EEEE", None, T0),
        (3, "AAAA", "EEEE", 2, T0),
        (4, "AAAA", "AAAA", 0, T0),
        (5, "EEEE", "AAAA", None, T0),
        (6, "aaaa", "DDDD", None, T0),
        (7, "AAAA", " DDDD", 3, T0),
        (8, "AAAA", "DDDD", -1, T0 + dt.timedelta(days=1)),
    ]
    spark.createDataFrame(requests, schemas.TRIP_REQUEST).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/trip_request.parquet"
    )
    return folder
