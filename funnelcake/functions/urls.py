"""URL and nested-parameter column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing-URL parameters read from each event's page location.
UTM_PARAMS = ["utm_source", "utm_medium", "utm_campaign"]
CLICK_ID_PARAMS = ["gclid", "fbclid", "msclkid"]


def url_param(url: Column, name: str) -> Column:
    """Text after the first ``name=`` in ``url`` up to the next '&' or the end.

    The match is not anchored to a parameter boundary ('xgclid=' also yields
    gclid).  No occurrence or a NULL url gives NULL; ``name=`` followed by '&'
    or the end gives the empty string.  The guard keeps Spark's "no match is
    empty string" from turning a missing parameter into ''.
    """
    token = f"{name}="
    return F.when(url.contains(token), F.regexp_extract(url, f"{name}=([^&]*)", 1))


def event_param(params: Column, key: str, field: str) -> Column:
    """``value.<field>`` of the first element of ``params`` whose key equals ``key``."""
    return F.get(F.filter(params, lambda p: p["key"] == F.lit(key)), 0)["value"][field]
