"""Format and parse single-line addresses: ``<number> <street>, <city>, <state>, <country>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "
# Placeholder for an address component that is null in the profile.
NULL_TEXT = "None"


def format_address(
    number: Column,
    street: Column,
    city: Column,
    state: Column,
    country: Column,
    null_placeholder: str = NULL_TEXT,
) -> Column:
    """Concatenate the five address components into one line, without trimming or escaping them."""
    number, street, *region = (
        F.coalesce(component.cast("string"), F.lit(null_placeholder))
        for component in (number, street, city, state, country)
    )
    return F.concat_ws(SEPARATOR, F.concat_ws(" ", number, street), *region)


def split_address(address: Column) -> dict[str, Column]:
    """Split an address from the right into ``street_line``, ``city``, ``state`` and ``country``.

    All four are null if there are fewer than four segments. A city, state or country of ``NULL_TEXT`` becomes null.
    """
    segments = F.split(address, SEPARATOR)
    num_segments = F.array_size(segments)
    components = {
        "street_line": F.array_join(
            F.slice(segments, 1, F.greatest(num_segments - 3, F.lit(0))), SEPARATOR
        )
    }
    for name, index in (("city", -3), ("state", -2), ("country", -1)):
        components[name] = F.nullif(
            F.try_element_at(segments, F.lit(index)), F.lit(NULL_TEXT)
        )
    return {
        name: F.when(num_segments >= 4, component)
        for name, component in components.items()
    }


def country_of(address: Column) -> Column:
    """Extract the country after the last separator, or ``NULL_TEXT`` if there is no separator. Never returns null."""
    return F.when(
        address.contains(SEPARATOR), F.substring_index(address, SEPARATOR, -1)
    ).otherwise(NULL_TEXT)


def is_complete_address(address: Column) -> Column:
    """Check whether an address has a street line and a non-placeholder city, state and country."""
    region = F.substring_index(address, SEPARATOR, -3)
    return (region != address) & ~F.array_contains(
        F.split(region, SEPARATOR), NULL_TEXT
    )
