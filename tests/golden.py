"""Small hand-written inputs with known results (all rows made up for the tests)."""

import datetime as dt

from tidings import schemas

T0 = "2024-03-01T10:00:00.000Z"
UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
EMPTY_ENTITIES = ([], None, [], [])


def post(pid, uid, screen_name, text, created_at=T0, offset=None, log_time=None):
    user = (uid, None, screen_name, None, False, 0, 0, 0)
    return (pid, created_at, user, text, "en", False, EMPTY_ENTITIES, 0,
            pid if offset is None else offset, log_time or BASE)


GOLDEN_POSTS = [
    post(1, 1, "ada", "#Solar, solar and WIND!"),
    post(2, 2, "bo", "Café with 5G", "2024-03-01T12:00:00.250+02:00"),
    post(3, 3, "cy", "solar"),
    post(4, 4, "Ada", "solar"),
    post(5, 5, "zed", "solar"),
    post(6, 6, "di", "A heat-pump on the Tram"),
    post(7, 6, "di", "solar_panel windy coal"),
    post(8, 6, "di", "RT @wind: https://x.example/solar", "2024-03-01T10:00:00.123987+0000"),
    post(9, 1, "ada", ""),
    post(10, 1, "ada", None),
    post(11, 7, None, "solar"),
    post(12, 5, "zed", "solar", "2024-03-01T10:00:00Z"),
    post(13, 1, "ada", "solar", None),
]


def changelog(pairs, start_seq=1, ts=BASE):
    return [(k, v, start_seq + i, ts) for i, (k, v) in enumerate(pairs)]


GOLDEN_CUSTOMERS = changelog([("ada", "Acme"), ("bo", "Borealis"), ("cy", "Cobalt"),
                              ("bo", "Birch"), ("cy", None), ("di", "Acme")])
GOLDEN_KEYWORDS = changelog([("solar", "Energy"), ("wind", "Energy"), ("café", "Food"),
                             ("heat pump", "Heating"), ("Tram", "Mobility"), ("5g", "Telecom"),
                             ("coal", "Energy"), ("coal", None)])


def ms(seconds=0.0):
    return BASE + dt.timedelta(seconds=seconds)


GOLDEN_MATCHES = [
    (1, "solar", "ada", "Acme", "energy", ms()),
    (1, "solar", "ada", "Acme", "energy", ms()),
    (1, "wind", "ada", "Acme", "energy", ms()),
    (2, "café", "bo", "Birch", "food", ms(0.25)),
    (2, "5g", "bo", "Birch", "telecom", ms(0.25)),
    (8, "wind", "di", "Acme", "energy", ms(0.123)),
    (8, "solar", "di", "Acme", "energy", ms(0.123)),
]
GOLDEN_REJECTS = {10: "null_text", 11: "null_user", 12: "bad_created_at", 13: "null_created_at"}


def frames(spark, posts=GOLDEN_POSTS, customers=GOLDEN_CUSTOMERS, keywords=GOLDEN_KEYWORDS):
    return (spark.createDataFrame(posts, schemas.POST_LOG),
            spark.createDataFrame(customers, schemas.CHANGELOG),
            spark.createDataFrame(keywords, schemas.CHANGELOG))
