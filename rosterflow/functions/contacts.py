"""Validate and normalize emails, phone numbers and other free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces. Never returns null."""
    return text.isNull() | (F.trim(text) == "")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def email_key(email: Column) -> Column:
    """Return the trimmed, lowercased email as a match key, or null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def email_domain(email: Column) -> Column:
    """Extract the trimmed, lowercased domain after the last ``@``, or null if there is no ``@``."""
    return F.when(
        email.contains("@"), F.lower(F.trim(F.substring_index(email, "@", -1)))
    )


def is_plausible_email(email: Column) -> Column:
    """Check whether an email has no spaces, exactly one ``@``, a non-empty local part and a dot in the domain."""
    return email.rlike(r"\A[^@ ]+@[^@ .]*\.[^@ ]*\z")


def phone_key(phone: Column) -> Column:
    """Return the ASCII digits of a phone number as a match key, or null if it has none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))
