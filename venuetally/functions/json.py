"""JSON documents and service responses, handled as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A document is wrapped as [text\n,"\u0000end"]. The wrapper parses, has two
# elements and ends with this marker only when the text is exactly one JSON
# value plus white space: trailing text, a second value or a cut-off string
# all break the wrapper. (The JSON escape below decodes to NUL + "end".)
_END_JSON = '\n,"\\u0000end"]'
_END_VALUE = "\u0000end"

# Documents of more bytes don't fit a VARIANT value and so can't be parsed.
LARGEST_DOCUMENT = 128 << 20

# A clean integer in text: optional white space, optional sign, ASCII digits.
CLEAN_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _wrap(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(_END_JSON)))


def _unwrap(wrapped: Column) -> Column:
    whole = (
        (F.array_size(wrapped.try_cast("array<variant>")) == 2)
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_VALUE))
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_document(text: Column) -> Column:
    """VARIANT of ``text`` if it is one complete JSON value, else NULL.

    A repeated key keeps its last value when the session allows duplicate
    keys (see ``venuetally.session.configure``). As a single expression the
    text is parsed once per use of the wrapper; ``with_document`` parses it
    exactly once.
    """
    return _unwrap(_wrap(text))


def with_document(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = parse_document(text), parsing each text once.

    The wrapper is parsed in its own projection; the optimizer keeps that
    projection apart because merging it would repeat the costly parse.
    """
    tmp = f"_{out}_wrapped"
    return df.withColumn(tmp, _wrap(F.col(text))).withColumn(out, _unwrap(F.col(tmp))).drop(tmp)


def as_object(v: Column) -> Column:
    """map<string, variant> of a JSON object, NULL for any other value."""
    return v.try_cast("map<string,variant>")


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def variant_text(v: Column) -> Column:
    """A string value without quotes; any other value as compact JSON."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def string_or_null(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def clean_integer(v: Column) -> Column:
    """64-bit integer of a JSON integer or of a string holding a clean
    integer; NULL for anything else (fractions, booleans, other text, null,
    values out of range)."""
    s = F.try_variant_get(v, "$", "string")
    return F.when(_may_be_integer(v) & s.rlike(CLEAN_INTEGER), s.try_cast("long"))


def _may_be_integer(v: Column) -> Column:
    """Whether the value is written as an integer or as text: 12.0 is neither."""
    return F.schema_of_variant(v).isin("BIGINT", "STRING")


def direct_count(resp: Column) -> Column:
    """The "count" member of a response object; SQL NULL when absent."""
    return F.try_variant_get(resp, "$.count", "variant")


def first_insight(resp: Column) -> Column:
    """First element of a non-empty "insights" list; SQL NULL when absent."""
    return F.try_variant_get(resp, "$.insights[0]", "variant")


def raw_count(resp: Column) -> Column:
    """The count value that decides: "count" when that key is present (even
    when null), else the "count" of the first "insights" element."""
    direct = direct_count(resp)
    return F.when(direct.isNotNull(), direct).otherwise(
        F.try_variant_get(first_insight(resp), "$.count", "variant"))


def response_count(resp: Column) -> Column:
    return clean_integer(raw_count(resp))


def count_present(resp: Column) -> Column:
    """True when a count or a first insights element is there at all."""
    return direct_count(resp).isNotNull() | first_insight(resp).isNotNull()


def with_count(df: DataFrame, resp: str, out: str, present: str | None = None) -> DataFrame:
    """Add ``out`` = response_count(resp) (and optionally ``present`` =
    count_present(resp)), computing each lookup once in staged projections."""
    r = F.col(resp)
    staged = (df.withColumn("_direct", direct_count(r))
              .withColumn("_first", first_insight(r)))
    if present:
        staged = staged.withColumn(present, F.col("_direct").isNotNull() | F.col("_first").isNotNull())
    staged = (staged.withColumn("_raw", F.when(F.col("_direct").isNotNull(), F.col("_direct"))
                                .otherwise(F.try_variant_get(F.col("_first"), "$.count", "variant")))
              .withColumn("_text", F.try_variant_get(F.col("_raw"), "$", "string")))
    return (staged.withColumn(out, F.when(_may_be_integer(F.col("_raw")) & F.col("_text").rlike(CLEAN_INTEGER),
                                          F.col("_text").try_cast("long")))
            .drop("_direct", "_first", "_raw", "_text"))
