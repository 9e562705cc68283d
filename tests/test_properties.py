"""Property-based checks of beacon field and context decoding against Python's own codecs."""

from __future__ import annotations

import base64
import json
from urllib.parse import quote, quote_plus

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from beaconlake.functions.fields import field
from tests import bruteforce as B

KEYS = ["se_ca", "se_la", "url", "p", "x"]
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
item = st.tuples(st.sampled_from(KEYS), text, st.sampled_from(["plus", "quote", "raw"]))
paths = st.lists(st.lists(item, max_size=6), min_size=1, max_size=40)


def encode(value: str, how: str) -> str:
    if how == "plus":
        return quote_plus(value)
    if how == "quote":
        return quote(value, safe="")
    return value.replace("&", "").replace("#", "")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paths)
def test_fields_match_python_unquote(spark, batches):
    rows = ["/i?" + "&".join(f"{k}={encode(v, how)}" for k, v, how in items) for items in batches]
    df = spark.createDataFrame([(p,) for p in rows], "path string")
    got = df.select("path", *[field(F.col("path"), k).alias(k) for k in KEYS]).collect()
    for r in got:
        for k in KEYS:
            assert r[k] == B.field(r["path"], k), (r["path"], k)


entry = st.fixed_dictionaries({}, optional={"userId": text, "userType": text,
                                            "data": st.fixed_dictionaries({}, optional={"userId": text, "device": text})})
context = st.fixed_dictionaries({"schema": text, "data": st.lists(entry, max_size=3)})
wrapping = st.tuples(st.booleans(), st.booleans(), st.integers(1, 2), st.booleans())


def wrap(obj, urlsafe: bool, pad: bool, times: int, split: bool) -> str:
    raw = json.dumps(obj).encode("utf-8")
    b64 = (base64.urlsafe_b64encode(raw) if urlsafe else base64.b64encode(raw)).decode()
    b64 = b64 if pad else b64.rstrip("=")
    if split and len(b64) > 8:
        b64 = b64[:8] + "\n" + b64[8:]
    for _ in range(times):
        b64 = quote(b64, safe="")
    return b64
