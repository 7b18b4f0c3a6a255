"""Column expressions that validate and clean phone numbers.

A *mobile* is the digit 1 followed by exactly ten ASCII digits, with nothing
before or after it.  Patterns use ``\\z`` (the very end of the text) rather than
``$`` so that a value with a trailing newline is never taken for a mobile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s understands it: space, tab, newline, vertical tab,
# form feed and carriage return.  Written out so that every regex dialect agrees.
WHITESPACE = r"[ \t\n\x0B\f\r]"

MOBILE_PATTERN = r"^1[0-9]{10}\z"
MOBILE_LIST_PATTERN = r"^1[0-9]{10}(,1[0-9]{10})*\z"
SERVICE_PREFIX = "10"

# Deleted from an owner phone list before validation: white space, every +86
# and a comma that is the first or the last raw character.  Hyphens stay, so a
# hyphenated list never validates.
OWNER_LIST_CHECK_DELETE = WHITESPACE + r"+|^,|,\z|\+86"
# Deleted from a contact number before validation.
CONTACT_CHECK_DELETE = WHITESPACE + r"+|\+86"
# Cleaning additionally deletes hyphens.
OWNER_LIST_CLEAN_DELETE = WHITESPACE + r"+|^,|,\z|\+86|-"
CONTACT_CLEAN_DELETE = WHITESPACE + r"+|\+86|-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_mobile(c: str | Column) -> Column:
    """True when the raw value is exactly a mobile number; NULL for NULL."""
    return _col(c).rlike(MOBILE_PATTERN)


def has_service_prefix(c: str | Column) -> Column:
    """True when the raw value starts with the service prefix 10."""
    return _col(c).startswith(SERVICE_PREFIX)


def owner_list_is_valid(c: str | Column) -> Column:
    """True when a comma-separated owner list holds only mobiles after light cleaning."""
    return F.regexp_replace(_col(c), OWNER_LIST_CHECK_DELETE, "").rlike(MOBILE_LIST_PATTERN)


def contact_phone_is_valid(c: str | Column) -> Column:
    """True when a listed contact number is a mobile once white space and +86 are gone."""
    return F.regexp_replace(_col(c), CONTACT_CHECK_DELETE, "").rlike(MOBILE_PATTERN)


def clean_owner_phones(c: str | Column) -> Column:
    """Owner phone list without white space, +86, hyphens and an outer comma."""
    return F.regexp_replace(_col(c), OWNER_LIST_CLEAN_DELETE, "")


def clean_contact_phone(c: str | Column) -> Column:
    """Contact number without white space, +86 and hyphens."""
    return F.regexp_replace(_col(c), CONTACT_CLEAN_DELETE, "")
