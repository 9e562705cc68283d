"""Search facets read from a search page URL.

Each facet is a leftmost, case-sensitive regex match over the URL; no match
gives NULL. Range facets (price, sizes, rooms) read ``/<tag>_lo,hi``
segments first and fall back to named minimum and maximum segments.
Vocabulary lookups (listing type, property type and the code facets) are
joins against the ``term_labels`` table, see :mod:`beaconlake.operators.vocab`.

Everything is a built-in expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search URLs are those containing either marker (case-sensitive).
SEARCH_MARKERS = ("cari", "search")

# Slug words that name a listing type, in match-preference order.
LISTING_TYPE_WORDS = ("dijual", "disewa", "jualsewa", "Dijual", "Disewa", "jual", "sewa")

# Slug words that name a property type, in match-preference order.
PROPERTY_TYPE_WORDS = ("vila", "properti", "rumah", "apartemen", "ruko", "komersial", "tanah", "kost",
                       "ruang-kantor", "gudang", "hotel", "pabrik", "kios", "kiosk", "factory", "gedung-bertingkat",
                       "kondotel", "condotel", "toko", "store")

# Magnitude words in slug prices, replaced in this order.
MAGNITUDE_WORDS = (("juta", "000000"), ("jt", "000000"), ("mily", "000000000"), ("mil", "000000000"),
                   ("%20", " "))

WORD = r"[\p{L}\p{N}_]"          # Unicode letters, digits and underscore
NUM = r"[0-9,]"                  # digits and commas
ALNUM = r"[0-9,A-Za-z]"          # digits, commas and ASCII letters
TYPE_TEXT = r"(?U)[A-Za-z_\-\s%20,]"  # letters, '_', '-', white space, '%', '2', '0', ','


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first(url, pattern: str) -> Column:
    """Group 1 of the leftmost match of ``pattern``, NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(url), pattern, 1), F.lit(""))


def is_search_url(url) -> Column:
    """True for URLs that contain a search marker; NULL URLs are not search URLs."""
    u = _col(url)
    cond = u.contains(SEARCH_MARKERS[0])
    for marker in SEARCH_MARKERS[1:]:
        cond = cond | u.contains(marker)
    return F.coalesce(cond, F.lit(False))


def listing_type_text(url) -> Column:
    """Normalised listing-type word (lower case, every ``di`` removed) or NULL."""
    v = F.coalesce(first(url, r"/listingType_(" + WORD + r"+)"),
                   first(url, "(" + "|".join(LISTING_TYPE_WORDS) + ")"))
    return F.replace(F.lower(v), F.lit("di"), F.lit(""))


def normalise_type(text) -> Column:
    """Lower case with ``-`` and ``%20`` turned into spaces (property-type key form)."""
    return F.replace(F.replace(F.lower(_col(text)), F.lit("-"), F.lit(" ")), F.lit("%20"), F.lit(" "))


def property_type_text(url) -> Column:
    """Normalised property-type text or NULL."""
    v = F.coalesce(first(url, r"/propertyType_(" + TYPE_TEXT + r"+)"),
                   first(url, "(" + "|".join(PROPERTY_TYPE_WORDS) + ")"))
    return normalise_type(v)


def code_token(url, segment: str, run: str, prefix: str) -> Column:
    """Vocabulary token ``prefix + value`` for the first ``/segment_value``; NULL if absent."""
    v = first(url, "/" + segment + "_(" + run + "+)")
    return F.concat(F.lit(prefix), v)


def rent_type_token(url) -> Column:
    return code_token(url, "rentType", WORD, "rent_type_")


def price_evaluation_token(url) -> Column:
    return code_token(url, "hasPriceEvaluation", NUM, "price_evaluation_")


def certification_token(url) -> Column:
    return code_token(url, "certificationType", NUM, "certification_type_")


def expand_magnitudes(text) -> Column:
    """Replace magnitude words by zeros (``100jt`` -> ``100000000``), in a fixed order."""
    v = _col(text)
    for word, repl in MAGNITUDE_WORDS:
        v = F.replace(v, F.lit(word), F.lit(repl))
    return v


def range_bounds(url, tag: str) -> tuple[Column, Column]:
    """(lo, hi) of ``/tag_lo,hi`` segments.

    lo is the text before the first comma of the last segment (may be
    ``''``); hi is the second comma-separated part of the last segment that
    has a comma, NULL when that part is empty. No segment: both NULL.
    """
    runs = F.regexp_extract_all(_col(url), F.lit("/" + tag + "_(" + NUM + "+)"), 1)
    last = F.try_element_at(runs, F.lit(-1))
    lo = F.substring_index(last, ",", 1)
    with_comma = F.filter(runs, lambda r: r.contains(","))
    hi = F.try_element_at(F.split(F.try_element_at(with_comma, F.lit(-1)), ","), F.lit(2))
    return lo, F.nullif(hi, F.lit(""))


def price_bounds(url) -> tuple[Column, Column]:
    lo, hi = range_bounds(url, "harga")
    low = F.coalesce(lo, first(url, r"/MinHarga_([0-9]+)"), expand_magnitudes(first(url, "min-(" + ALNUM + "+)")))
    high = F.coalesce(hi, first(url, r"/MaksHarga_([0-9]+)"), expand_magnitudes(first(url, "maks-(" + ALNUM + "+)")))
    return low, high


def bounded(url, tag: str, min_segment: str, max_segment: str) -> tuple[Column, Column]:
    """Range facet: ``/tag_lo,hi`` first, then the named minimum and maximum segments."""
    lo, hi = range_bounds(url, tag)
    return (F.coalesce(lo, first(url, min_segment + "(" + NUM + "+)")),
            F.coalesce(hi, first(url, max_segment + "(" + NUM + "+)")))


def land_size_bounds(url):
    return bounded(url, "landSize", "/MinLuasTanah_", "/MaksLuasTanah_")


def building_size_bounds(url):
    return bounded(url, "buildingSize", "/MinLuasBangunan_", "/MaksLuasBangunan_")


def bedroom_bounds(url):
    return bounded(url, "bedrooms", "MinKamarTidur_", "MaksKamarTidur_")


def bathroom_bounds(url):
    return bounded(url, "bathrooms", "MinKamarMandi_", "MaksKamarMandi_")


def keyword(url) -> Column:
    """Keyword text after ``/keywords_``; only ``%20`` is turned into a space."""
    return F.replace(first(url, r"/keywords_(" + TYPE_TEXT + r"+)"), F.lit("%20"), F.lit(" "))


def sort_code(url) -> Column:
    return F.coalesce(first(url, "sort_(" + NUM + "+)"), first(url, "Urut_(" + NUM + "+)"))


def page_number(url) -> Column:
    return first(url, "page_(" + NUM + "+)")


def land_size_raw(url) -> Column:
    return first(url, "/landSize_(" + NUM + "+)")
