"""Snapshot documents: choose files, parse them and flatten them into history rows.

A landing area is any DataFrame of files with columns ``path`` (relative to
the landing root), ``modified_at`` and ``value`` (the whole file as text):
the ``snapshots`` table, or ``venuetally.sources.landing.read_landing`` over
real files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetally.functions import json as J
from venuetally.functions import paths as P
from venuetally.functions import text as X

# --- choosing files -------------------------------------------------------

def candidates(files: DataFrame, prefix: str = "") -> DataFrame:
    """Files whose names mark them as snapshots, under a plain-text prefix."""
    path = F.col("path")
    return files.where(P.is_candidate(path) & P.under_prefix(path, prefix))


def snapshot_files(files: DataFrame, prefix: str = "") -> DataFrame:
    """Listed snapshot candidates: path and upload time."""
    return candidates(files, prefix).select("path", "modified_at")


def snapshot_keys(files: DataFrame) -> DataFrame:
    """Each candidate's sortable time key and whether it is a real time."""
    return (candidates(files)
            .select("path", P.snapshot_key(F.col("path")).alias("snapshot_key"))
            .withColumn("valid", P.key_is_valid(F.col("snapshot_key"))))


def latest_snapshot_file(files: DataFrame, prefix: str = "") -> DataFrame:
    """The one newest candidate by key (ties: smallest path); no row if none.

    A distributed top-1: each task keeps its best row and one task merges them.
    """
    return (candidates(files, prefix)
            .select("path", P.snapshot_key(F.col("path")).alias("snapshot_key"))
            .orderBy(F.col("snapshot_key").desc(), F.col("path").asc())
            .limit(1))


def unprocessed_files(files: DataFrame, ledger: DataFrame, prefix: str = "") -> DataFrame:
    """Candidates whose exact path has no marker in the ledger."""
    marked = ledger.select("path").distinct()
    return snapshot_files(files, prefix).join(marked, "path", "left_anti")


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Audit of the landing area against the ledger, one row per issue."""
    marks = ledger.groupBy("path").agg(
        F.count(F.lit(1)).alias("markers"), F.min("processed_at").alias("first_marked"))
    unprocessed = (snapshot_files(files).join(marks.select("path"), "path", "left_anti")
                   .select("path", F.lit("unprocessed").alias("issue"),
                           F.lit(None).cast("timestamp").alias("first_marked")))
    orphans = (marks.join(files.select("path"), "path", "left_anti")
               .select("path", F.lit("orphan_marker").alias("issue"), "first_marked"))
    repeated = (marks.where(F.col("markers") > 1)
                .select("path", F.lit("repeated_marker").alias("issue"), "first_marked"))
    return unprocessed.unionByName(orphans).unionByName(repeated)


# --- parsing --------------------------------------------------------------

def parsed_documents(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Candidates with their content as a VARIANT (NULL when it is not one
    complete JSON value)."""
    picked = candidates(files).select("path", "modified_at", *(extra or []), "value")
    return J.with_document(picked, "value", "doc").drop("value")


def read_snapshots(files: DataFrame) -> DataFrame:
    """Candidates that hold one JSON value, re-serialised as compact JSON."""
    return (parsed_documents(files).where(F.col("doc").isNotNull())
            .select("path", F.to_json("doc").alias("doc")))


def city_entries(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (file, city key) of documents that are JSON objects.

    ``city_value`` is the VARIANT under the key and ``city_obj`` the same
    value as a map when it is an object.
    """
    extra = extra or []
    docs = parsed_documents(files, extra).select(
        "path", *extra, J.as_object(F.col("doc")).alias("doc_obj"))
    # explode_outer and a filter on its output: an inner explode would make
    # the optimizer add a "non-empty map" filter below it, which repeats the
    # parse of the whole document.
    return (docs.select("path", *extra, F.explode_outer("doc_obj").alias("city", "city_value"))
            .where(F.col("city").isNotNull())
            .withColumn("city_obj", J.as_object(F.col("city_value"))))


def _failed(city_obj: Column) -> Column:
    return city_obj.isNull() | F.map_contains_key(city_obj, "error")


def split_failed_cities(files: DataFrame) -> DataFrame:
    """Per (file, city): failed when the value is not an object or has an
    "error" key (even a null one); error is the text when it is a string."""
    obj = F.col("city_obj")
    return city_entries(files).select(
        "path", "city", _failed(obj).alias("failed"),
        J.string_or_null(F.element_at(obj, F.lit("error"))).alias("error"))


def newest_entries(files: DataFrame) -> DataFrame:
    """Per city, whether its entry in the newest file that names it is failed.

    Files without a valid time key don't count. Of files with the same key, the one with
    the smallest path is taken.
    """
    keyed = files.withColumn("key_ns", P.key_to_ns(P.snapshot_key(F.col("path")))).where(F.col("key_ns").isNotNull())
    order = F.struct((-F.col("key_ns")).alias("age"), F.col("path"))
    return city_entries(keyed, ["key_ns"]).groupBy("city").agg(F.min_by(_failed(F.col("city_obj")), order).alias("failed"))


def newest_by_prefix(files: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(prefix, path): the newest candidate under each plain-text ``prefix``, as in ``latest_snapshot_file``.

    A path meets only prefixes that it begins with: it is cut to each length that a prefix
    has, and the cuts are joined by equality.
    """
    lengths = prefixes.select(F.length("prefix").alias("length")).distinct().agg(F.sort_array(F.collect_set("length")))
    lengths = lengths.first()[0]  # no more than the longest path has characters
    cuts = (candidates(files).select("path", P.snapshot_key(F.col("path")).alias("key"),
                                     F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length"))
            .where(F.length("path") >= F.col("length"))
            .withColumn("prefix", F.substring("path", F.lit(1), F.col("length"))))
    return (cuts.join(prefixes.select("prefix").distinct(), "prefix", "left_semi")
            .groupBy("prefix", "key").agg(F.min("path").alias("path"))
            .groupBy("prefix").agg(F.max_by("path", "key").alias("path")))


def _error_text(entries: DataFrame) -> Column:
    """Masked error text of a failed city: the "error" string, or the value as
    compact JSON when it is not an object; NULL for a null error."""
    obj = F.col("city_obj")
    err = F.element_at(obj, F.lit("error"))
    raw = F.when(obj.isNull(), F.to_json(F.col("city_value"))).otherwise(
        F.when(J.is_json_null(err), F.lit(None).cast("string")).otherwise(J.variant_text(err)))
    return X.mask_keys(raw)


def failed_city_report(files: DataFrame) -> DataFrame:
    """Cities dropped for errors, per file, with service keys masked."""
    e = city_entries(files)
    return e.where(_failed(F.col("city_obj"))).select("path", "city", _error_text(e).alias("error"))


def explode_snapshots(files: DataFrame) -> DataFrame:
    """One row per (file, city, category key) where the city value is an
    object; the response is that member as compact JSON."""
    return (city_entries(files)
            .select("path", "city", F.explode_outer("city_obj").alias("category", "resp"))
            .where(F.col("category").isNotNull())
            .select("path", "city", "category", F.to_json("resp").alias("response")))


def _usable_responses(files: DataFrame, categories: DataFrame, extra: list[str]) -> DataFrame:
    """Responses of usable cities whose label is a known category."""
    cats = categories.select("category", "place_type", "rating_filter")
    usable = F.when(~_failed(F.col("city_obj")), F.col("city_obj"))
    return (city_entries(files, extra)
            .select("path", *extra, "city", F.explode_outer(usable).alias("category", "resp"))
            .where(F.col("category").isNotNull())
            .join(cats, "category"))


def decode_categories(files: DataFrame, categories: DataFrame) -> DataFrame:
    """Exploded responses whose label matches a category exactly."""
    cats = categories.select("category", "place_type", "rating_filter")
    return (explode_snapshots(files).join(cats, "category")
            .select("path", "city", "category", "place_type", "rating_filter"))


def flattened_counts(files: DataFrame, categories: DataFrame,
                     extra: list[str] | None = None) -> DataFrame:
    """Every known-label response of a usable city with its count (NULL when
    the response yields none) and whether a count was present at all."""
    extra = extra or []
    rows = _usable_responses(files, categories, extra)
    return J.with_count(rows, "resp", "count", "present").select(
        "path", *extra, "city", "category", "place_type", "rating_filter", "count", "present")


def normalize_snapshots(files: DataFrame, categories: DataFrame, batch_ns: Column | int) -> DataFrame:
    """History rows of snapshot files, all stamped with one batch time."""
    ts = batch_ns if isinstance(batch_ns, Column) else F.lit(batch_ns).cast("long")
    return (flattened_counts(files, categories)
            .where(F.col("count").isNotNull())
            .select(F.col("path").alias("source_path"), ts.alias("ingestion_timestamp"),
                    "city", "place_type", "rating_filter", "count"))


def normalize_by_key_time(files: DataFrame, categories: DataFrame) -> DataFrame:
    """History rows of files with a valid key, each stamped with its key time."""
    keyed = files.withColumn("key_ns", P.key_to_ns(P.snapshot_key(F.col("path"))))
    return (flattened_counts(keyed.where(F.col("key_ns").isNotNull()), categories, ["key_ns"])
            .where(F.col("count").isNotNull())
            .select(F.col("path").alias("source_path"), F.col("key_ns").alias("ingestion_timestamp"),
                    "city", "place_type", "rating_filter", "count"))


def _response_rows(files: DataFrame, categories: DataFrame, with_key_check: bool) -> DataFrame:
    """One pass over the candidates: a row per bad file, per failed city and
    per response of a usable city, with everything needed to judge them.

    Each document is parsed once; file, city and response levels come from
    two outer explodes, and the category list (small) is joined by label.
    """
    cand = (candidates(files).select("path", "value")
            .withColumn("key_ns", P.key_to_ns(P.snapshot_key(F.col("path")))))
    if with_key_check:
        cand = cand.withColumn("key_ok", F.col("key_ns").isNotNull())
    else:
        cand = cand.withColumn("key_ok", F.lit(True))
    cand = cand.withColumn("too_large", F.octet_length("value") > J.LARGEST_DOCUMENT)
    docs = J.with_document(cand, "value", "doc").drop("value")
    doc_obj = J.as_object(F.col("doc"))
    file_reason = (F.when(~F.col("key_ok"), "bad_key")
                   .when(F.col("doc").isNull() & F.col("too_large"), "too_large")
                   .when(F.col("doc").isNull(), "bad_json")
                   .when(doc_obj.isNull(), "not_object"))
    docs = docs.select("path", "key_ns", (F.col("doc").isNotNull() & doc_obj.isNotNull()).alias("parsed"),
                       file_reason.alias("file_reason"), doc_obj.alias("doc_obj"))
    cities = (docs.select("path", "key_ns", "parsed", "file_reason",
                          F.explode_outer(F.when(F.col("file_reason").isNull(), F.col("doc_obj")))
                          .alias("city", "city_value"))
              .withColumn("city_obj", J.as_object(F.col("city_value"))))
    city_failed = F.col("city").isNotNull() & _failed(F.col("city_obj"))
    cities = cities.select(
        "path", "key_ns", "parsed", "file_reason", "city",
        F.when(city_failed, F.when(F.col("city_obj").isNull(), "city_not_object")
               .otherwise("city_error")).alias("city_reason"),
        F.when(city_failed, _error_text(cities)).alias("error"),
        F.when(F.col("city").isNotNull() & ~city_failed, F.col("city_obj")).alias("usable_obj"))
    responses = cities.select(
        "path", "key_ns", "parsed", "file_reason", "city", "city_reason", "error",
        F.explode_outer("usable_obj").alias("category", "resp"))
    known = categories.select("category", "place_type", "rating_filter", F.lit(True).alias("_known"))
    responses = (responses.join(known, "category", "left")
                 .withColumn("known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known"))
    return J.with_count(responses, "resp", "count", "present")


def response_rows(files: DataFrame, categories: DataFrame) -> DataFrame:
    """Every file, failed city and response of the candidates in one frame,
    parsed once, from which both the key-time history rows
    (``rows_by_key_time``) and the rejects (``rejects_of``) are taken."""
    return _response_rows(files, categories, with_key_check=True).drop("resp")


def rows_by_key_time(responses: DataFrame) -> DataFrame:
    """History rows of a ``response_rows`` frame, stamped with each file's key time."""
    ok = (F.col("file_reason").isNull() & F.col("city_reason").isNull()
          & F.col("known") & F.col("count").isNotNull())
    return responses.where(ok).select(
        F.col("path").alias("source_path"), F.col("key_ns").alias("ingestion_timestamp"),
        "city", "place_type", "rating_filter", "count")


def snapshot_rejects(files: DataFrame, categories: DataFrame) -> DataFrame:
    """What flattening cannot use: one reason per rejected file, city or response.

    A file is rejected whole for an invalid time key, text that is not one
    JSON value ("too_large" if it has too many bytes to be parsed), or a value
    that is not an object. Otherwise each failed city
    is rejected (error text masked), and each known-label response of a
    usable city that yields no count ("bad_count" when a count or a first
    insights element is there but unusable, else "no_count").
    """
    return rejects_of(_response_rows(files, categories, with_key_check=True))


def rejects_of(rows: DataFrame) -> DataFrame:
    """The rejects of a ``response_rows`` frame."""
    bad_response = F.col("known") & F.col("count").isNull()
    reason = F.coalesce(F.col("file_reason"), F.col("city_reason"),
                        F.when(bad_response, F.when(F.col("present"), "bad_count").otherwise("no_count")))
    null_s = F.lit(None).cast("string")
    return (rows.where(F.col("file_reason").isNotNull() | F.col("city_reason").isNotNull() | bad_response)
            .select("path",
                    F.when(F.col("file_reason").isNull(), F.col("city")).alias("city"),
                    F.when(F.col("city_reason").isNull() & F.col("file_reason").isNull(),
                           F.col("category")).cast("string").alias("category"),
                    reason.alias("reason"),
                    F.when(F.col("city_reason").isNotNull(), F.col("error")).otherwise(null_s).alias("error")))


def ingestion_summary(files: DataFrame, categories: DataFrame) -> DataFrame:
    """Per candidate file: parsed, usable and failed cities, flattened rows.

    One parse per file; the counts are summed per (file, city) and then per
    file, two small aggregations.
    """
    rows = _response_rows(files, categories, with_key_check=False)
    per_city = (rows.groupBy("path", "city")
                .agg(F.max("parsed").alias("parsed"),
                     F.max(F.col("city_reason").isNotNull()).alias("failed"),
                     F.count_if(F.col("known") & F.col("count").isNotNull()).alias("rows")))
    has_city = F.col("city").isNotNull()
    return (per_city.groupBy("path")
            .agg(F.max("parsed").alias("parsed"),
                 F.count_if(has_city & ~F.col("failed")).alias("ok_cities"),
                 F.count_if(has_city & F.col("failed")).alias("failed_cities"),
                 F.sum("rows").alias("rows"))
            .select("path", "parsed", F.col("ok_cities").cast("long").alias("ok_cities"),
                    F.col("failed_cities").cast("long").alias("failed_cities"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
