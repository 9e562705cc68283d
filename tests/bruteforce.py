"""Plain-Python restatements of the beacon rules, used as independent checks on small tables."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re
from urllib.parse import unquote, unquote_plus

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")


def raw_field(path: str, key: str):
    if "?" not in path:
        return None
    for item in path.split("?", 1)[1].split("&"):
        if item.startswith(key + "="):
            value = item[len(key) + 1:]
            if value:
                return value
    return None


def field(path: str, key: str):
    v = raw_field(path, key)
    return None if v is None else unquote_plus(v, errors="replace")


def receive_time(text: str):
    if not ISO.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def millis_time(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]{1,18}", text):
        return None
    try:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    except OverflowError:
        return None


def context_data(path: str):
    v = raw_field(path, "cx")
    if v is None:
        return None
    for _ in range(3):
        v = unquote(v, errors="replace")
    v = v.replace("\r", "").replace("\n", "").replace("-", "+").replace("_", "/")
    body = v.rstrip("=")
    if not re.fullmatch(r"[A-Za-z0-9+/]*", body):
        return None
    try:
        raw = base64.b64decode(body + "=" * (-len(body) % 4))
        obj = json.loads(raw.decode("utf-8"))
    except (binascii.Error, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), list):
        return None
    return obj["data"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def entry_fields(e):
    e = e if isinstance(e, dict) else {}
    d = e.get("data") if isinstance(e.get("data"), dict) else {}
    return (_text(e.get("schema")), _text(e.get("userId")), _text(e.get("userType")), _text(e.get("sId")),
            _text(e.get("location")), _text(d.get("userId")), _text(d.get("device")), _text(d.get("appVersion")),
            _text(d.get("osVersion")))


def username(path: str):
    for e in context_data(path) or []:
        f = entry_fields(e)
        if f[1] is not None:
            return f[1]
        if f[5] is not None:
            return f[5]
    return None


def ipv4_ok(ip: str) -> bool:
    m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", ip)
    return bool(m) and all(int(g) <= 255 for g in m.groups())


# ---------------------------------------------------------------- search facets (Python re semantics)

def _first(pattern, url):
    m = re.search(pattern, url)
    return m.group(1) if m else None


def _bounds(url, tag):
    runs = re.findall("/" + tag + "_([0-9,]+)", url)
    if not runs:
        return None, None
    lo = runs[-1].split(",")[0]
    with_comma = [r for r in runs if "," in r]
    hi = with_comma[-1].split(",")[1] if with_comma else None
    return lo, (hi if hi else None)


def _magnitudes(v):
    if v is None:
        return None
    for a, b in (("juta", "000000"), ("jt", "000000"), ("mily", "000000000"), ("mil", "000000000"), ("%20", " ")):
        v = v.replace(a, b)
    return v


def _lookup(token, vocab):
    return None if token is None else vocab.get(token, "Any")


def search_facets(url: str, vocab: dict) -> dict:
    """The 18 facets plus the raw land size, restated with Python's ``re`` for comparison."""
    norm = {}
    for t, label in sorted(vocab.items()):
        norm.setdefault(t.lower().replace("-", " ").replace("%20", " "), label)
    lt = _first(r"/listingType_(\w+)", url) or _first(r"(dijual|disewa|jualsewa|Dijual|Disewa|jual|sewa)", url)
    pt = _first(r"/propertyType_([A-Za-z_\-\s%20,]+)", url) or _first(
        r"(vila|properti|rumah|apartemen|ruko|komersial|tanah|kost|ruang-kantor|gudang|hotel|pabrik|kios|kiosk|"
        r"factory|gedung-bertingkat|kondotel|condotel|toko|store)", url)
    out = {
        "listing_type": _lookup(None if lt is None else lt.lower().replace("di", ""), vocab),
        "property_type": None if pt is None else norm.get(pt.lower().replace("-", " ").replace("%20", " "), "Any"),
    }
    for name, seg, run, prefix in (("rent_type", "rentType", r"\w", "rent_type_"),
                                   ("price_evaluation", "hasPriceEvaluation", "[0-9,]", "price_evaluation_"),
                                   ("certification_type", "certificationType", "[0-9,]", "certification_type_")):
        v = _first("/" + seg + "_(" + run + "+)", url)
        out[name] = _lookup(None if v is None else prefix + v, vocab)
    lo, hi = _bounds(url, "harga")
    out["min_price"] = lo if lo is not None else (_first(r"/MinHarga_([0-9]+)", url)
                                                  or _magnitudes(_first(r"min-([0-9,A-Za-z]+)", url)))
    out["max_price"] = hi if hi is not None else (_first(r"/MaksHarga_([0-9]+)", url)
                                                  or _magnitudes(_first(r"maks-([0-9,A-Za-z]+)", url)))
    kw = _first(r"/keywords_([A-Za-z_\-\s%20,]+)", url)
    out["keyword"] = None if kw is None else kw.replace("%20", " ")
    for prefix, tag, lo_seg, hi_seg in (("land_size", "landSize", "/MinLuasTanah_", "/MaksLuasTanah_"),
                                        ("building_size", "buildingSize", "/MinLuasBangunan_", "/MaksLuasBangunan_"),
                                        ("bedrooms", "bedrooms", "MinKamarTidur_", "MaksKamarTidur_"),
                                        ("bathrooms", "bathrooms", "MinKamarMandi_", "MaksKamarMandi_")):
        lo, hi = _bounds(url, tag)
        out["min_" + prefix] = lo if lo is not None else _first(lo_seg + "([0-9,]+)", url)
        out["max_" + prefix] = hi if hi is not None else _first(hi_seg + "([0-9,]+)", url)
    out["sort_type"] = _first(r"sort_([0-9,]+)", url) or _first(r"Urut_([0-9,]+)", url)
    out["pagination"] = _first(r"page_([0-9,]+)", url)
    out["land_size"] = _first(r"/landSize_([0-9,]+)", url)
    return out


# ---------------------------------------------------------------- referrals (Python re semantics)

OWN = ("hunianku", "griyapro")


def site_group(refr):
    if refr is None:
        return None
    m = re.match(r"(?:.*?://)?([^/?#:]*)", refr, flags=re.S)
    labels = m.group(1).lower().split(".")
    if "google" in labels:
        return "Google"
    if "facebook" in labels or "fb" in labels:
        return "Facebook"
    if any(o in labels for o in OWN):
        return "Own site"
    return "Other"
