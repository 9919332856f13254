"""JSON payload text (gauge and asset-metadata responses) parsed inside the JVM.

A landed body must be one complete JSON object. It is parsed once into a variant, from which the
envelope fields and the records are read with their JSON kinds, so text that only looks like an
object is told from a real one, and one malformed record does not hide its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.operators.once import compute_once

GAUGE_RECORD = "struct<value:variant,value_classification:string,update_time:string,timestamp:string>"

ASSET_RECORD = (
    "struct<id:bigint,name:string,symbol:string,category:string,description:string,slug:string,"
    "logo:string,subreddit:string,notice:string,date_added:string,tags:array<string>,"
    "`tag-names`:array<string>,`tag-groups`:array<string>>"
)

ENVELOPE = ["is_json", "payload", "data_shape", "error_code"]


def complete_json(docs: DataFrame, name: str, body: str = "body") -> DataFrame:
    """Add the variant of a text that is one whole JSON value; null for anything else.

    Parsers stop at the end of the first value and ignore what follows it. Wrapped in an array, the
    text must therefore be the only element, and an element added behind it must be reached. Each
    text is parsed once, whatever reads the variant or filters by it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.when(alone, F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))))
    parsed = compute_once(docs, _followed=followed)
    whole = F.when(F.try_variant_get("_followed", "$[1]", "int") == 0, F.try_variant_get("_followed", "$[0]", "variant"))
    return compute_once(parsed, **{name: whole}).drop("_followed")


def is_object(v: Column | str) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column | str) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def whole_number(v: Column) -> Column:
    """A JSON number without a fraction (35 or 35.0) as an integer; other kinds and numbers give null."""
    number = F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    double = F.when(number, F.try_variant_get(v, "$", "double"))
    return F.when(double == F.floor(double), F.try_variant_get(v, "$", "int"))


def with_envelope(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the envelope facts of a JSON body.

    ``is_json`` tells whether it is one complete object, ``payload`` is its data as a variant,
    ``data_shape`` the kind of the data ('object', 'array', 'null', 'absent' or 'other') and
    ``error_code`` the status code as text. All but ``is_json`` are null when it is no such object.
    Of members with the same name the last one counts.
    """
    parsed = complete_json(docs, "_document", body)
    parsed = parsed.withColumn("is_json", is_object("_document"))
    parsed = parsed.withColumn("payload", F.when(F.col("is_json"), F.try_variant_get("_document", "$.data", "variant")))
    shape = (
        F.when(~F.col("is_json"), F.lit(None).cast("string"))
        .when(F.col("payload").isNull(), F.lit("absent"))
        .when(F.is_variant_null("payload"), F.lit("null"))
        .when(is_object("payload"), F.lit("object"))
        .when(is_array("payload"), F.lit("array"))
        .otherwise(F.lit("other"))
    )
    code = F.when(F.col("is_json"), F.try_variant_get("_document", "$.status.error_code", "string"))
    return parsed.select(*docs.columns, "is_json", "payload", shape.alias("data_shape"), code.alias("error_code"))


def gauge_rejection(shape: Column, error_code: Column, is_json: Column) -> Column:
    """Why a gauge body must not be loaded, or null."""
    return (
        F.when(~is_json, F.lit("unparseable"))
        .when(error_code.isNotNull() & (error_code != "0"), F.lit("error_envelope"))
        .when(shape.isin("absent", "null"), F.lit("missing_data"))
        .when(~shape.isin("object", "array"), F.lit("wrong_shape"))
    )


def asset_rejection(shape: Column, error_code: Column, is_json: Column) -> Column:
    """Why an asset-metadata body must not be loaded, or null."""
    return (
        F.when(~is_json, F.lit("unparseable"))
        .when(error_code.isNotNull() & (error_code != "0"), F.lit("error_envelope"))
        .when(shape.isin("absent", "null"), F.lit("missing_data"))
        .when(shape != "object", F.lit("wrong_shape"))
    )


def payload_elements(shape: str = "data_shape", payload: str = "payload") -> Column:
    """The payload as an array of records: its elements, or the lone object itself."""
    return F.when(F.col(shape) == "object", F.array(payload)).when(
        F.col(shape) == "array", F.try_variant_get(payload, "$", "array<variant>")
    )


def gauge_records(env: DataFrame, keep: list[str]) -> DataFrame:
    """One row per reading record of enveloped gauge bodies whose data is an object or an array.

    ``ordinal`` is 0 for a lone object, else the array position. An element that is no object keeps
    its row, with null fields; a ``value`` that is not a whole JSON number is null.
    """
    elements = env.select(*keep, F.posexplode(payload_elements()).alias("ordinal", "_element"))
    records = elements.select(*keep, "ordinal", F.try_variant_get("_element", "$", GAUGE_RECORD).alias("r"))
    return records.select(
        *keep,
        "ordinal",
        whole_number(F.col("r.value")).alias("value"),
        F.col("r.value_classification").alias("value_classification"),
        F.col("r.update_time").alias("update_time"),
        F.col("r.timestamp").alias("timestamp"),
    )


def asset_records(env: DataFrame, keep: list[str]) -> DataFrame:
    """One row per member of the id-keyed ``data`` object of enveloped asset bodies.

    ``map_key`` is the member name and ``r`` the typed record, null where the member is no object.
    """
    members = F.when(F.col("data_shape") == "object", F.try_variant_get("payload", "$", "map<string,variant>"))
    return env.select(*keep, F.explode(members).alias("map_key", "_member")).select(
        *keep, "map_key", F.try_variant_get("_member", "$", ASSET_RECORD).alias("r")
    )
