"""Column expressions for email addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(email: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)


def mailbox_domain(email: Column | str) -> Column:
    """Return the normalized domain after the last ``@``, or an empty string if there is none."""
    address = normalize_email(email)
    return F.when(address.contains("@"), F.substring_index(address, "@", -1)).otherwise(
        ""
    )
