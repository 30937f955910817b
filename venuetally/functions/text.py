"""String expressions: display labels and masking of service keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed display labels for the two main place types.
DISPLAY_LABELS = {"cafe": "Cafes", "restaurant": "Restaurants"}

# A service key passed as a URL parameter: "key=" and the characters up to
# the next "&", white space or quote.
KEY_PATTERN = r"""key=[^&\s"']+"""


# A leaked key: what follows "key=" as long as it can be part of one.
LEAKED_KEY = "(?<=key=)[A-Za-z0-9_-]+"


def title_case(s: Column) -> Column:
    """Upper-case the first letter and each letter after a character that is
    neither a letter nor a digit; lower-case all other letters
    ("ice_cream_shop" gives "Ice_Cream_Shop")."""
    chars = F.split(s, "(?!^)")
    return F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when(
                (i == 0) | ~F.element_at(chars, i).rlike(r"^[\p{L}\p{N}]$"), F.upper(c)
            ).otherwise(F.lower(c)),
        ),
        "",
    )


def place_type_display(place_type: Column) -> Column:
    expr = None
    for raw, label in DISPLAY_LABELS.items():
        expr = (F.when(place_type == raw, F.lit(label)) if expr is None
                else expr.when(place_type == raw, F.lit(label)))
    return expr.otherwise(title_case(place_type))


def mask_keys(text: Column) -> Column:
    """Replace every service key value by ***."""
    return F.regexp_replace(text, KEY_PATTERN, "key=***")


def leaked_keys(text: Column) -> Column:
    """All keys in a text, repeats included; none for a null text."""
    found = F.regexp_extract_all(text, F.lit(LEAKED_KEY), F.lit(0))
    return F.when(text.contains("key="), found).otherwise(F.array().cast("array<string>"))


def without_leaked_keys(text: Column) -> Column:
    """The text with *** in place of each key and nothing else changed."""
    return F.regexp_replace(text, LEAKED_KEY, "***")
