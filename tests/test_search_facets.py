"""Search facets on hand-written URLs covering every fallback branch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beaconlake.plans import search as job

P = "event_search_param_"

VOCAB = [("rumah", "House", "property_type"), ("tanah", "Land", "property_type"),
         ("office-space", "Office Space", "property_type"), ("jual", "Sale", "listing_type"),
         ("sewa", "Rent", "listing_type"), ("sale", "Sale", "listing_type"), ("rent", "Rent", "listing_type"),
         ("certification_type_1", "HGB", "certificate"), ("market_type_1", "Primary", "market_type")]

CASES = [
    ("/cari/Rumah-Disewa-di-Depok", "listing_type", "Rent"),
    ("/cari/disewa/listingType_sale", "listing_type", "Sale"),
    ("/cari/rumah/jualsewa", "listing_type", "Any"),
    ("/cari/tanah/dijual", "property_type", "Land"),
    ("/cari/Rumah-dijual", "property_type", None),
    ("/cari/propertyType_office-space", "property_type", "Office Space"),
    ("/cari/propertyType_house,land", "property_type", "Any"),
    ("/cari/properti/", "property_type", "Any"),
    ("/cari/rentType_1", "rent_type", "Any"),
    ("/cari/hasPriceEvaluation_1", "price_evaluation", "Any"),
    ("/cari/certificationType_1", "certification_type", "HGB"),
    ("/cari/certificationType_0,1", "certification_type", "Any"),
    ("/cari/x-min-100jt-maks-5mily", "min_price", "100000000"),
    ("/cari/x-min-100jt-maks-5mily", "max_price", "5000000000"),
    ("/cari/x-min-100rb", "min_price", "100rb"),
    ("/cari/x-min-100rb", "max_price", None),
    ("/cari/x-min-1jt/harga_10,/MaksHarga_90", "min_price", "10"),
    ("/cari/x-min-1jt/harga_10,/MaksHarga_90", "max_price", "90"),
    ("/cari/harga_,20/MinHarga_5", "min_price", ""),
    ("/cari/harga_,20/MinHarga_5", "max_price", "20"),
    ("/cari/harga_1,2/harga_3", "min_price", "3"),
    ("/cari/harga_1,2/harga_3", "max_price", "2"),
    ("/cari/harga_1,2,3", "min_price", "1"),
    ("/cari/harga_1,2,3", "max_price", "2"),
    ("/cari/minharga_1000", "min_price", None),
    ("/cari/minharga_1000", "max_price", None),
    ("/cari/admin-7", "min_price", "7"),
    ("/cari/keywords_family%20home", "keyword", "family home"),
    ("/cari/keywords_blok21", "keyword", "blok2"),
    ("/cari/MinLuasTanah_1500", "min_land_size", "1500"),
    ("/cari/MinLuasTanah_1500", "max_land_size", None),
    ("/cari/buildingSize_40,90", "min_building_size", "40"),
    ("/cari/buildingSize_40,90", "max_building_size", "90"),
    ("/cari/bedrooms_2/MaksKamarTidur_4", "min_bedrooms", "2"),
    ("/cari/bedrooms_2/MaksKamarTidur_4", "max_bedrooms", "4"),
    ("/cari/MinKamarMandi_1", "min_bathrooms", "1"),
    ("/cari/MinKamarMandi_1", "max_bathrooms", None),
    ("/cari/Urut_2/sort_9", "sort_type", "9"),
    ("/cari/page_3#top", "pagination", "3"),
    ("/cari/Hlmn_3", "pagination", None),
]


@pytest.fixture(scope="module")
def facets(spark):
    urls = sorted({c[0] for c in CASES})
    events = spark.createDataFrame([(u,) for u in urls] + [(None,), ("/no/marker/here",)], "event_url string")
    vocab = spark.createDataFrame(VOCAB, "token string, label string, term_group string")
    df = job.search_events(events).select("event_url")
    df = job.with_bounds(job.with_codes(job.with_types(df, vocab), vocab))
    return {r["event_url"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("url,name,expected", CASES)
def test_facet(facets, url, name, expected):
    assert facets[url][P + name] == expected


def test_only_search_urls_kept(facets):
    assert None not in facets and "/no/marker/here" not in facets


def test_land_size_raw(spark):
    df = spark.createDataFrame([("/cari/landSize_60,120",), ("/cari/x",)], "event_url string")
    out = {r[0]: r[1] for r in df.select("event_url", job.S.land_size_raw(F.col("event_url"))).collect()}
    assert out == {"/cari/landSize_60,120": "60,120", "/cari/x": None}
