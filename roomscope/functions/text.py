"""Text tests and transformations on listing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A city name the city price report accepts: one or more of the ASCII letters
# and the characters space, tab, line feed, form feed and carriage return,
# matched against the whole value.  Java regex: \A and \z anchor at the true
# ends of the text ($ would also match before a final line terminator).
PLAIN_CITY_NAME = "\\A[A-Za-z \\t\\n\\f\\r]+\\z"


def is_plain_city_name(city: Column) -> Column:
    """True for a non-NULL city made only of ASCII letters and blank characters; else false."""
    return F.coalesce(city.rlike(PLAIN_CITY_NAME), F.lit(False))


def amenity_items(amenities: Column) -> Column:
    """The comma-separated items of an amenities string, spaces trimmed, empty items dropped."""
    return F.filter(F.transform(F.split(amenities, ",", -1), lambda x: F.trim(x)), lambda x: x != "")


def amenity_set_key(amenities: Column) -> Column:
    """Order-, spacing- and repeat-free key of an amenities string: distinct items sorted, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(amenity_items(amenities))), ",")


def join_head(values: Column, n: int = 3, sep: str = ", ") -> Column:
    """The first ``n`` array elements joined by ``sep``; '' for an empty array, NULL for NULL."""
    return F.array_join(F.slice(values, 1, n), sep)


def place_label(city: Column) -> Column:
    """'name, country' of a city struct; NULL when either part is NULL."""
    return F.concat(city["name"], F.lit(", "), city["country"])
