"""The landed-responses table: identity, deduplication and failure classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.operators import pages

IDENTITY = ["kind", "key", "month", "status", "fetched_at", "body_digest"]
JSON_KINDS = ["history", "realtime", "places"]


def with_digest(responses: DataFrame) -> DataFrame:
    """Add ``body_digest`` (SHA-256 of the body, null for a null body).

    Identical rows share all identity columns; comparing digests instead of
    bodies keeps the deduplication shuffle small.
    """
    return responses.withColumn("body_digest", F.sha2(F.col("body"), 256))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response: identical landings count once."""
    df = responses if "body_digest" in responses.columns else with_digest(responses)
    return df.dropDuplicates(IDENTITY)


def is_json_object(body: Column) -> Column:
    """True for one JSON object with nothing after it."""
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def is_success_code(body: Column) -> Column:
    """True if the answer's ``code`` is the text ``"200"``; the number 200 is not."""
    code = F.try_variant_get(F.try_parse_json(body), "$.code", "variant")
    return F.coalesce((F.schema_of_variant(code) == "STRING") & (F.try_variant_get(code, "$", "string") == "200"), F.lit(False))


def has_key(body: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(key)), F.lit(False))


def failure_reason(kind: Column, status: Column, body: Column) -> Column:
    """The first failure that applies to a landed response, or null when it passes.

    Order: ``status``; ``not_json`` (JSON kinds); ``code`` (real-time); ``no_pois``
    (geocoder; an empty list passes); ``no_observations`` (archive; ``[]``
    passes); ``no_container`` (daily page, city index); ``bad_date`` (daily page);
    ``no_station_id`` (location page).
    """
    observations = F.from_json(body, schemas.HISTORY_BODY)["observations"]
    items = pages.daily_items(body)
    return (
        F.when(status != 200, F.lit("status"))
        .when(kind.isin(*JSON_KINDS) & ~is_json_object(body), F.lit("not_json"))
        .when((kind == "realtime") & ~is_success_code(body), F.lit("code"))
        .when((kind == "places") & ~has_key(body, "pois"), F.lit("no_pois"))
        .when((kind == "history") & observations.isNull(), F.lit("no_observations"))
        .when((kind == "daily_page") & pages.daily_list(body).isNull(), F.lit("no_container"))
        .when((kind == "city_index") & pages.index_table(body).isNull(), F.lit("no_container"))
        .when((kind == "daily_page") & F.exists(items, lambda x: ~x["date_ok"]), F.lit("bad_date"))
        .when((kind == "location_page") & pages.location_id(body).isNull(), F.lit("no_station_id"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` to every response row; null means it passes."""
    return responses.withColumn("reason", failure_reason(F.col("kind"), F.col("status"), F.col("body")))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Distinct failing responses with their reason and body (the quarantine rows).

    Rows are classified first and only the failures are deduplicated, so the
    shuffle carries the failed minority, not every landed body.
    """
    df = responses if "body_digest" in responses.columns else with_digest(responses)
    return classify_responses(df).where(F.col("reason").isNotNull()).dropDuplicates(IDENTITY)


def dedupe_decoded(decoded: DataFrame, identity: list[str]) -> DataFrame:
    """Decoded rows of identical landings counted once: one row per response identity and position."""
    return decoded.dropDuplicates(identity)


def order_among_ties(responses: DataFrame) -> DataFrame:
    """(key, fetched_at, body_digest, tie) for different answers to one key fetched at the same time; ``tie`` counts up by body.

    Only such answers are compared by their bodies; all others have no row here.
    """
    df = responses if "body_digest" in responses.columns else with_digest(responses)
    same = ["key", "fetched_at"]
    tied = df.groupBy(*same).agg(F.min("body_digest").alias("a"), F.max("body_digest").alias("b")).where("a <> b").select(*same)
    bodies = df.join(tied, same, "left_semi").select(*same, "body_digest", "body").distinct()
    return bodies.select(*same, "body_digest", F.row_number().over(Window.partitionBy(*same).orderBy("body")).alias("tie"))


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The most recently fetched row per key; ties go to the largest body digest.

    An aggregate with map-side combine, so a key landed very many times is
    reduced before the shuffle instead of being sorted in one task.
    """
    return _pick_per_key(df, keys, latest=True)


def earliest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The first fetched row per key; ties go to the smallest body digest."""
    return _pick_per_key(df, keys, latest=False)


def _pick_per_key(df: DataFrame, keys: list[str], latest: bool) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    order = F.struct("fetched_at", F.coalesce("body_digest", F.lit("")).alias("d"))
    row = F.struct(*cols)
    best = F.max_by(row, order) if latest else F.min_by(row, order)
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*")
