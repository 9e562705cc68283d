"""Referrer labelling: a short source label and a coarse site group.

The source label keeps external sites short (``https://www.google.co.id/x``
-> ``google``) and spells out own-site sections (``<host>-cari``,
``<host>-properti-<listing id>``, ``<host>-account``), which is what agent
traffic analysis needs. The site group buckets referrers into Google,
Facebook, own site or other by whole host labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host prefixes (and host labels) of the marketplace's own sites.
OWN_SITES = ("hunianku", "griyapro")

# Own-site sections that are named in the referral label.
OWN_SECTIONS = ("cari", "properti", "account")

# Site groups by whole host label, first match wins.
SITE_GROUPS = (("Google", ("google",)), ("Facebook", ("facebook", "fb")))
OWN_SITE_GROUP = "Own site"
OTHER_GROUP = "Other"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def referral_label(refr, own_sites: Sequence[str] = OWN_SITES) -> Column:
    """Short referral source of a referrer URL (see module docstring)."""
    rest = F.regexp_replace(_col(refr), r"(?s)https?://(www.)?", "")
    pieces = F.split(rest, "/")
    host = F.try_element_at(pieces, F.lit(1))
    section = F.try_element_at(pieces, F.lit(3))
    detail = F.try_element_at(pieces, F.lit(4))
    own = F.lit(False)
    for site in own_sites:
        own = own | rest.startswith(F.lit(site))
    with_section = F.when(section.isin(*OWN_SECTIONS), F.concat(host, F.lit("-"), section)).otherwise(host)
    with_listing = F.when((section == F.lit("properti")) & detail.isNotNull(),
                          F.concat(with_section, F.lit("-"), F.substring_index(detail, "-", -1))
                          ).otherwise(with_section)
    external = F.regexp_replace(rest, r"(?s)\.co.*$", "")
    return F.when(own, with_listing).otherwise(external)


def referrer_host_labels(refr) -> Column:
    """Lower-cased dot-separated labels of the referrer's host."""
    host = F.regexp_extract(_col(refr), r"(?s)^(?:.*?://)?([^/?#:]*)", 1)
    return F.split(F.lower(host), r"\.")


def site_group(refr, own_sites: Sequence[str] = OWN_SITES) -> Column:
    """``Google``, ``Facebook``, ``Own site`` or ``Other`` by whole host label; NULL stays NULL."""
    labels = referrer_host_labels(refr)

    def has_any(names):
        cond = F.lit(False)
        for n in names:
            cond = cond | F.array_contains(labels, F.lit(n))
        return cond

    expr = None
    for group, names in SITE_GROUPS:
        expr = F.when(has_any(names), F.lit(group)) if expr is None else expr.when(has_any(names), F.lit(group))
    expr = expr.when(has_any(own_sites), F.lit(OWN_SITE_GROUP)).otherwise(F.lit(OTHER_GROUP))
    return F.when(_col(refr).isNotNull(), expr)
