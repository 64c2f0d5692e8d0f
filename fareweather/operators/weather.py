"""Weather documents -> one categorised row per observation time.

Three inputs are handled:

* fetched documents with a declared nested schema (``dim_weather_from_docs``);
* landed files of mixed shapes kept as text (``parse_landing`` and friends), parsed with
  ``try_parse_json`` into a VARIANT so one scan reads list, object and flat layouts and
  sets broken files aside instead of failing;
* documents read with an inferred schema (``normalise_inferred``), whose fields are
  resolved against whatever the schema offers.

Deduplication keeps one row per observation time with an explicit survivor order, as a
map-side combinable ``min`` over a struct that leads with the order keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from fareweather.config import WeatherRules
from fareweather.functions import (
    day_of_week,
    epoch_micros,
    epoch_seconds_to_timestamp,
    hour_of_day,
    weather_category,
    weather_category_stormy,
)
from fareweather.schemas import WEATHER_COLUMNS

# Defaults for fields a document does not have at all (a JSON null stays NULL).
DEFAULT_TEMPERATURE = 0.0
DEFAULT_HUMIDITY = 0
DEFAULT_WIND_SPEED = 0.0
DEFAULT_CONDITION = "Unknown"
DEFAULT_DESCRIPTION = "Unknown"

# Quarantine reasons for landed files.
REASON_EMPTY = "empty_body"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_an_object"
REASON_NO_TIME = "no_time"

FLAT_FIELDS = (
    "temperature",
    "humidity",
    "wind_speed",
    "weather_condition",
    "weather_description",
    "simulated",
    "supplied_category",
)


def flatten_docs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nested documents (``weather`` as a list) -> flat observation columns.

    Condition and description come from the first list element; an empty or NULL list
    gives NULL rather than an error.
    """
    first = F.get(F.col("weather"), 0)
    return docs.select(
        *keep,
        F.col("dt"),
        F.col("main.temp").alias("temperature"),
        F.col("main.humidity").alias("humidity"),
        F.col("wind.speed").alias("wind_speed"),
        first["main"].alias("weather_condition"),
        first["description"].alias("weather_description"),
        F.col("simulated"),
        F.col("weather_category").alias("supplied_category"),
    )


def flatten_object_docs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The same flat columns when ``weather`` is a single object instead of a list."""
    return docs.select(
        *keep,
        F.col("dt"),
        F.col("main.temp").alias("temperature"),
        F.col("main.humidity").alias("humidity"),
        F.col("wind.speed").alias("wind_speed"),
        F.col("weather.main").alias("weather_condition"),
        F.col("weather.description").alias("weather_description"),
        F.lit(None).cast("boolean").alias("simulated"),
        F.lit(None).cast("string").alias("supplied_category"),
    )


def flatten_flat_docs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat exports ``timestamp, temp, humidity, wind_speed, weather_main, weather_description``.

    Produces a ``timestamp`` column (no ``dt``) parsed from the 'YYYY-MM-DD HH:MM:SS' text.
    Fields a file does not have are NULL.
    """

    def opt(name: str, dtype: str) -> Column:
        return F.col(name).cast(dtype) if name in docs.columns else F.lit(None).cast(dtype)

    return docs.select(
        *keep,
        opt("timestamp", "string").try_cast("timestamp_ntz").alias("timestamp"),
        opt("temp", "double").alias("temperature"),
        opt("humidity", "int").alias("humidity"),
        opt("wind_speed", "double").alias("wind_speed"),
        opt("weather_main", "string").alias("weather_condition"),
        opt("weather_description", "string").alias("weather_description"),
        F.lit(None).cast("boolean").alias("simulated"),
        F.lit(None).cast("string").alias("supplied_category"),
    )


def keep_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order``, then by the remaining columns.

    A ``min`` over a struct that starts with the order columns is partially aggregated
    before the shuffle, so a key repeated across many files costs one row per task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    picked = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])


def categorise(df: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Set ``weather_category`` from the condition, keeping a supplied category on simulated rows."""
    cond = F.col("weather_condition")
    derived = weather_category_stormy(cond) if rules.stormy_mapping else weather_category(cond)
    if rules.keep_supplied_category and not rules.stormy_mapping:
        supplied = F.coalesce(F.col("simulated"), F.lit(False)) & F.col("supplied_category").isNotNull()
        derived = F.when(supplied, F.col("supplied_category")).otherwise(derived)
    return df.withColumn("weather_category", derived)


def weather_id(timestamp: Column | str = "timestamp") -> Column:
    """Id of a dimension row loaded for a new observation time.

    It depends on the time alone. The dimension holds each loaded time once, so ids are
    unique whichever run or micro-batch gives them, stay the same on a replay, and lie far
    above any numbered from 1.
    """
    return F.lit(10**18) + epoch_micros(timestamp)


def to_dimension(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project to the nine weather-dimension columns, after those in ``keep``, recomputing hour and weekday."""
    return df.withColumns(
        {"hour_of_day": hour_of_day("timestamp"), "day_of_week": day_of_week("timestamp")}
    ).select(
        *keep,
        F.col("timestamp"),
        F.col("temperature").cast("double"),
        F.col("humidity").cast("int"),
        F.col("wind_speed").cast("double"),
        F.col("weather_condition").cast("string"),
        F.col("weather_description").cast("string"),
        F.col("weather_category").cast("string"),
        F.col("hour_of_day").cast("int"),
        F.col("day_of_week").cast("int"),
    ).select(*keep, *WEATHER_COLUMNS)


DOC_ORDER = ("landed_at", "run_id", "source_file")


def dim_weather_from_docs(docs: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Fetched documents -> one categorised row per observation time (``dt``).

    Documents without ``dt`` are left out (see ``docs_without_dt``). Of repeated ``dt``
    values the earliest landed document wins, then the smallest run, then file name.
    """
    keep = [c for c in DOC_ORDER if c in docs.columns]
    flat = flatten_docs(docs.filter(F.col("dt").isNotNull()), keep=keep)
    one = keep_first(flat, "dt", keep)
    with_ts = one.withColumn("timestamp", epoch_seconds_to_timestamp("dt", rules.local_tz)).filter("timestamp IS NOT NULL")
    return to_dimension(categorise(with_ts, rules))


def docs_without_dt(docs: DataFrame) -> DataFrame:
    """The side output of documents that carry no observation time, or one outside the calendar."""
    return docs.filter(epoch_seconds_to_timestamp("dt").isNull())


# ---------------------------------------------------------------- landed files (VARIANT)


END_OF_BODY = "end_of_landed_body"


def _v() -> Column:
    return F.col("_v")


def _present(path: str, v: Column | None = None) -> Column:
    # A missing path is SQL NULL; a JSON null is a VARIANT null, which is present.
    return F.try_variant_get(v if v is not None else _v(), path, "variant").isNotNull()


def _get(path: str, dtype: str, v: Column | None = None) -> Column:
    return F.try_variant_get(v if v is not None else _v(), path, dtype)


def _first_present(paths: Sequence[str], dtype: str, default) -> Column:
    out = F.lit(default).cast(dtype)
    for p in reversed(paths):
        out = F.when(_present(p), _get(p, dtype)).otherwise(out)
    return out


def parse_landing(landing: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Parse landed bodies of any known shape; adds the observation columns and a verdict.

    Each output takes the first candidate field the document has: time from ``dt``
    (epoch seconds) else ``timestamp`` text; temperature ``main.temp``, ``temp``,
    ``temperature``; humidity ``main.humidity``, ``humidity``; wind ``wind.speed``,
    ``wind_speed``; condition and description from the first element of ``weather`` (or
    ``weather`` itself when it is an object), else ``weather_main`` /
    ``weather_condition`` and ``weather_description``. Absent fields take the defaults.
    ``_loadable`` is false for bodies that are not one JSON object or have no time, and
    ``reason`` says why.

    The result is observed (rows parsed and rows loadable, under a ``weather_parse_*``
    metric name). The observation point also keeps later filters from being pushed
    beneath the parse, so each body is parsed exactly once.
    """
    # The parser ignores whatever follows the first value. Inside an object of its own, with one
    # field after it, a body with trailing text breaks that object, hides the field or adds others.
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit(f',"{END_OF_BODY}":1}}')))
    fields = F.size(F.try_variant_get("_w", "$", "map<string,variant>"))
    whole = (F.try_variant_get("_w", f"$.{END_OF_BODY}", "int") == 1) & (fields == 2)
    parsed = landing.withColumn("_w", wrapped)
    parsed = parsed.withColumn("_v", F.when(whole, F.try_variant_get("_w", "$.body", "variant"))).drop("_w")
    is_object = _v().isNotNull() & F.regexp_like(F.col("body"), F.lit(r"^\s*\{"))

    dt = _get("$.dt", "bigint")
    ts_text = _get("$.timestamp", "string")
    time = F.coalesce(epoch_seconds_to_timestamp(dt, rules.local_tz), ts_text.try_cast("timestamp_ntz"))

    w_present = _present("$.weather")
    w_is_list = _get("$.weather", "array<variant>").isNotNull()
    elem = F.when(w_is_list, _get("$.weather[0]", "variant")).otherwise(_get("$.weather", "variant"))
    condition = F.when(w_present, F.try_variant_get(elem, "$.main", "string")).otherwise(
        _first_present(["$.weather_main", "$.weather_condition"], "string", DEFAULT_CONDITION)
    )
    description = F.when(w_present, F.try_variant_get(elem, "$.description", "string")).otherwise(
        _first_present(["$.weather_description"], "string", DEFAULT_DESCRIPTION)
    )

    out = parsed.withColumns(
        {
            "timestamp": F.when(is_object, time),
            "temperature": _first_present(["$.main.temp", "$.temp", "$.temperature"], "double", DEFAULT_TEMPERATURE),
            "humidity": _first_present(["$.main.humidity", "$.humidity"], "int", DEFAULT_HUMIDITY),
            "wind_speed": _first_present(["$.wind.speed", "$.wind_speed"], "double", DEFAULT_WIND_SPEED),
            "weather_condition": condition,
            "weather_description": description,
            "simulated": _get("$.simulated", "boolean"),
            "supplied_category": _get("$.weather_category", "string"),
            "_is_object": is_object,
        }
    )
    # Only bodies that failed to parse are checked for being blank.
    blank = F.trim(F.col("body"), F.lit(" \t\r\n")) == ""
    reason = (
        F.when(_v().isNull(), F.when(blank, REASON_EMPTY).otherwise(REASON_NOT_JSON))
        .when(~F.col("_is_object"), REASON_NOT_OBJECT)
        .when(F.col("timestamp").isNull(), REASON_NO_TIME)
    )
    verdict = out.withColumn("reason", reason).withColumn("_loadable", F.col("reason").isNull()).drop("_v", "_is_object")
    return verdict.observe(
        f"weather_parse_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_loadable")).alias("loadable"),
    )


LANDING_ORDER = ("landed_at", "object_key", "body")


def weather_from_landing(landing: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Landed files -> one categorised row per observation time.

    Of repeated times the earliest landed file wins, then the smallest object key, then
    the body text; a file delivered twice adds nothing.
    """
    good = parse_landing(landing, rules).filter(F.col("_loadable"))
    cols = [*LANDING_ORDER, "timestamp", *FLAT_FIELDS]
    one = keep_first(good.select(*cols), "timestamp", list(LANDING_ORDER))
    return to_dimension(categorise(one, rules))


def quarantine_landing(landing: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Landed files that cannot be loaded, unchanged, with a short reason."""
    return (
        parse_landing(landing, rules)
        .filter(~F.col("_loadable"))
        .select("object_key", "landed_at", "run_id", "body", "reason")
    )


def source_file_inventory(landing: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Per landed file name: deliveries, loadable and set-aside deliveries, first/last landing."""
    parsed = parse_landing(landing, rules)
    return (
        parsed.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_if(F.col("_loadable")).alias("good_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("bad_rows", F.col("landed_rows") - F.col("good_rows"))
        .select("object_key", "landed_rows", "good_rows", "bad_rows", "first_landed_at", "last_landed_at")
        .orderBy("object_key")
    )


# ------------------------------------------------------------- inferred schema (drift)


def _field_type(schema: StructType, path: Sequence[str]):
    dtype = schema
    for name in path:
        if isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, StructType) or name not in dtype.fieldNames():
            return None
        dtype = dtype[name].dataType
    return dtype


def _resolve(df: DataFrame, candidates: Sequence[str], dtype: str, default) -> Column:
    # The default stands in for fields that no document has; a NULL in a field stays NULL.
    present = [F.col(c).cast(dtype) for c in candidates if _field_type(df.schema, c.split(".")) is not None]
    if not present:
        return F.lit(default).cast(dtype)
    return present[0] if len(present) == 1 else F.coalesce(*present)


def _weather_part(df: DataFrame, part: str) -> list[Column]:
    dtype = _field_type(df.schema, ["weather"])
    if dtype is None or not isinstance(dtype, StringType) and _field_type(df.schema, ["weather", part]) is None:
        return []
    if isinstance(dtype, ArrayType):
        return [F.get(F.col("weather"), 0)[part]]
    if isinstance(dtype, StructType):
        return [F.col(f"weather.{part}")]
    if isinstance(dtype, StringType):
        # Mixed list and object documents are inferred as JSON text.
        w = F.col("weather")
        return [F.coalesce(F.get_json_object(w, f"$[0].{part}"), F.get_json_object(w, f"$.{part}"))]
    return []


def normalise_inferred(df: DataFrame, rules: WeatherRules = WeatherRules(), use_defaults: bool = True) -> DataFrame:
    """Normalise documents read with an inferred schema, using whichever fields it offers.

    Each output takes the first candidate field in ``df.schema`` that is not NULL. Only if
    the schema has none of them does it take the default (unless ``use_defaults`` is off). Rows with no time are left out; the
    result is deduplicated per timestamp and categorised like the other loaders.
    """
    times = []
    if _field_type(df.schema, ["dt"]) is not None:
        times.append(epoch_seconds_to_timestamp(F.col("dt").cast("long"), rules.local_tz))
    if _field_type(df.schema, ["timestamp"]) is not None:
        times.append(F.col("timestamp").cast("string").try_cast("timestamp_ntz"))
    time = F.coalesce(*times) if len(times) > 1 else (times[0] if times else F.lit(None).cast("timestamp_ntz"))

    def dflt(value):
        return value if use_defaults else None

    cond = _weather_part(df, "main") + [
        F.col(c).cast("string") for c in ("weather_main", "weather_condition") if _field_type(df.schema, [c])
    ]
    desc = _weather_part(df, "description") + [
        F.col(c).cast("string") for c in ("weather_description",) if _field_type(df.schema, [c])
    ]
    if use_defaults:
        cond = cond or [F.lit(DEFAULT_CONDITION)]
        desc = desc or [F.lit(DEFAULT_DESCRIPTION)]
    order = [c for c in ("landed_at", "object_key", "source_file") if c in df.columns]
    flat = df.select(
        *order,
        time.alias("timestamp"),
        _resolve(df, ["main.temp", "temp", "temperature"], "double", dflt(DEFAULT_TEMPERATURE)).alias("temperature"),
        _resolve(df, ["main.humidity", "humidity"], "int", dflt(DEFAULT_HUMIDITY)).alias("humidity"),
        _resolve(df, ["wind.speed", "wind_speed"], "double", dflt(DEFAULT_WIND_SPEED)).alias("wind_speed"),
        (F.coalesce(*cond) if cond else F.lit(None).cast("string")).alias("weather_condition"),
        (F.coalesce(*desc) if desc else F.lit(None).cast("string")).alias("weather_description"),
        _resolve(df, ["simulated"], "boolean", None).alias("simulated"),
        _resolve(df, ["weather_category"], "string", None).alias("supplied_category"),
    ).filter(F.col("timestamp").isNotNull())
    one = keep_first(flat, "timestamp", order)
    return to_dimension(categorise(one, rules))


# ------------------------------------------------------------- several shapes at once


def union_weather_batches(*frames: DataFrame) -> DataFrame:
    """Union separately normalised inputs by column name; duplicates are kept.

    Each input is one shape already flattened (``flatten_docs``, ``flatten_object_docs``
    or ``flatten_flat_docs``), so the union happens once per shape, not once per file.
    Columns missing from a shape are NULL.
    """
    if not frames:
        raise ValueError("no inputs to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def weather_from_shapes(
    list_docs: DataFrame | None = None,
    object_docs: DataFrame | None = None,
    flat_docs: DataFrame | None = None,
    rules: WeatherRules = WeatherRules(),
    order: Sequence[str] = ("landed_at", "source_file"),
) -> DataFrame:
    """Documents of the three shapes -> one categorised row per observation time."""
    parts = []
    for docs, flatten in ((list_docs, flatten_docs), (object_docs, flatten_object_docs)):
        if docs is not None:
            keep = [c for c in order if c in docs.columns]
            flat = flatten(docs.filter(F.col("dt").isNotNull()), keep=keep)
            parts.append(flat.withColumn("timestamp", epoch_seconds_to_timestamp("dt", rules.local_tz)).drop("dt"))
    if flat_docs is not None:
        keep = [c for c in order if c in flat_docs.columns]
        parts.append(flatten_flat_docs(flat_docs, keep=keep).filter(F.col("timestamp").isNotNull()))
    merged = union_weather_batches(*parts)
    keys = [c for c in order if c in merged.columns]
    return to_dimension(categorise(keep_first(merged, "timestamp", keys), rules))


def quarantine_reasons(landing: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Set-aside landed deliveries per reason: deliveries and distinct file names."""
    return (
        quarantine_landing(landing, rules)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("object_key").alias("files"))
        .orderBy("reason")
    )


# --------------------------------------------------------------- upkeep of the dimension


def repair_dimension(weather: DataFrame) -> DataFrame:
    """One row per observation time, with the standard category mapping and without default-filled rows.

    Default-filled rows have the condition 'Unknown' and the temperature 0. Of the rest the
    row with the smallest id stays, its values unchanged; category, hour and weekday are set anew.
    """
    filled = F.coalesce((F.col("weather_condition") == DEFAULT_CONDITION) & (F.col("temperature") == 0), F.lit(False))
    one = keep_first(weather.filter(~filled), "timestamp", ["id"])
    return to_dimension(one.withColumn("weather_category", weather_category("weather_condition")), keep=["id"])


def weather_versions(landing: DataFrame, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Every version of each observation time's weather, with the span in which it was current.

    A reading starts a version if any value differs from the reading landed before it. Of
    readings landed at the same moment the first by file name, then text, counts.
    """
    values = ["temperature", "humidity", "wind_speed", "weather_condition", "weather_description", "weather_category"]
    good = parse_landing(landing, rules).filter("_loadable").select(*LANDING_ORDER, "timestamp", *FLAT_FIELDS)
    rest = ["object_key", "body", *FLAT_FIELDS]
    moments = good.groupBy("timestamp", "landed_at").agg(F.min(F.struct(*rest)).alias("first"))
    readings = to_dimension(categorise(moments.select("timestamp", "landed_at", "first.*"), rules), keep=["landed_at"])
    by_landing = Window.partitionBy("timestamp").orderBy("landed_at")
    now = F.struct(*values)
    changed = readings.withColumn("before", F.lag(now).over(by_landing)).filter(
        F.col("before").isNull() | ~now.eqNullSafe(F.col("before"))
    )
    until = F.lead("landed_at").over(by_landing)
    spans = changed.withColumn("valid_from", F.col("landed_at")).withColumn("valid_to", until)
    return spans.select("timestamp", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *values)
