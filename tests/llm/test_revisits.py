"""Revisits against a plain search for the latest earlier response."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pitwall.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, url string, captured_at timestamp, is_revisit boolean, etag string, "
          "last_modified string, digest string, headers array<struct<name:string,value:string>>, "
          "at string")
START = datetime(2024, 1, 1)


def test_same_as_a_search_of_all_responses(spark):
    # Invented captures of a few addresses, one of them with most rows; many share a moment.
    rng = random.Random(4)
    rows = []
    for i in range(600):
        when = START + timedelta(hours=rng.randrange(200)) if rng.random() > 0.02 else None
        url = rng.choice(["a.org/x"] * 5 + ["b.org", None, "c.org"])
        rows.append((i, url, when, rng.random() < 0.6, rng.choice(["1", "1", "W/1", "2", None]),
                     None, rng.choice(["d", None]), [("Date", str(i)), ("Content-Type", f"t{i}")], "x"))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3]}
    for r in (r for r in rows if r[3]):
        old = [(o[2], o[0], o) for o in rows if not o[3] and o[1] == r[1] and r[1] and r[2] and o[2]
               and o[2] < r[2]]
        if not old:
            want = "missing"
        else:
            last = max(old)[2]
            bare = lambda tag: tag and tag.removeprefix("W/")
            want = (("etag" if bare(r[4]) == bare(last[4]) else "changed") if r[4] and last[4] else
                    ("digest" if r[6] == last[6] else "changed") if r[6] and last[6] else "unchecked")
        row = got[r[0]]
        assert row.outcome == want
        if want in ("missing", "changed"):
            assert row.refers_to is None
        else:
            assert row.refers_to == last[0]
            assert {h["name"]: h["value"] for h in row.headers} \
                == {"Date": str(r[0]), "Content-Type": f"t{last[0]}"}


def test_addresses_and_empty_table(spark):
    urls = ["http://A.org:80/x/?b=2&utm_source=f&a=1#top", "https://a.org/x?a=1&b=2", "A.org/x?a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert {r[0] for r in df.select(canonical_url(F.col("u"))).collect()} == {"a.org/x?a=1&b=2"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
