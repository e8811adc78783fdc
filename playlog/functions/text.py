"""JSON text, URI and list helpers used inside the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACK_URI_PREFIX = "spotify:track:"


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no spacing, for comparing by value.

    Text that is not JSON is kept as it is, so two different invalid texts
    still compare unequal.
    """
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def second_image_url(images: Column) -> Column:
    """URL of the second object of an images JSON array; NULL if absent."""
    return F.get_json_object(images, "$[1].url")


def track_id_from_uri(uri: Column) -> Column:
    """The id after ``spotify:track:``; NULL for any other kind of URI."""
    return F.when(uri.startswith(TRACK_URI_PREFIX),
                  F.substring(uri, len(TRACK_URI_PREFIX) + 1, 1 << 30))


def blank_to_null(c: Column) -> Column:
    """An empty string becomes NULL; whitespace is not trimmed."""
    return F.when(c != "", c)


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)
