"""Checks and conversions of raw JSON scoring requests, as column expressions.

A body is parsed with ``try_parse_json`` into a VARIANT; its shape is
read with ``schema_of_variant`` and each feature value is checked and
converted inside the row with higher-order functions. Nothing leaves the
JVM, and each body is parsed once.

Rules, first failing wins:

* ``malformed_json``   - the body is not one JSON object;
* ``missing_features`` - there is no ``features`` key;
* ``bad_features``     - ``features`` is null or not an object;
* ``bad_value``        - a value is not a finite JSON number, a boolean
  (true = 1, false = 0) or a string holding a finite decimal number with
  optional surrounding white space;
* ``bad_top_n``        - on explain requests, ``top_n`` is present but not a
  non-negative integer.

Names are kept exactly as written; a repeated name keeps its last value
(``spark.sql.variant.allowDuplicateKeys`` is switched on for that).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOP_N = 10
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMERIC_TYPES = INTEGER_TYPES + ("FLOAT", "DOUBLE")


def allow_duplicate_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _finite(d: Column) -> Column:
    """NULL for NULL; NaN counts as larger than infinity."""
    return F.abs(d) < F.lit(float("inf"))


def _is_number(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def value_as_double(x: Column) -> Column:
    """A feature value as a finite number, NULL if it is not valid."""
    as_double = F.try_variant_get(x, "$", "double")
    text = F.try_variant_get(x, "$", "string")
    text_num = F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double")
    t = _type(x)
    return (F.when(_is_number(t), F.when(_finite(as_double), as_double))
            .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
            .when(t == "STRING", F.when(text.rlike(NUMBER_TEXT) & _finite(text_num), text_num)))


def _values(fmap: Column) -> Column:
    return F.transform_values(fmap, lambda k, x: value_as_double(x))


def _all_valid(values: Column) -> Column:
    return F.forall(F.map_values(values), lambda d: d.isNotNull())


def once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is computed once for a row, however many later columns and filters use it.

    The optimizer copies a plain column into each filter and expression above it, but not one that comes out of ``explode``.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def parsed_requests(requests: DataFrame) -> DataFrame:
    """The requests with features (map<string,double>), top_n (int) and reject_reason of their bodies."""
    v, fmap, values, top, is_explain = F.col("_v"), F.col("_map"), F.col("_values"), F.col("_top"), F.col("endpoint") == F.lit("explain")
    parsed = once(once(requests, "_whole", _marked(F.col("body"))), "_v", _unmarked(F.col("_whole"), F.col("body")))
    read = once(parsed, "_map", F.try_variant_get(v, "$.features", "map<string,variant>"))
    read = once(read, "_values", _values(fmap))
    read = read.withColumn("_top", F.try_variant_get(v, "$.top_n", "variant"))
    feats = F.try_variant_get(v, "$.features", "variant")
    top_type, top_int = _type(top), F.try_variant_get(top, "$", "int")
    top_ok = ((top_type.isin(*INTEGER_TYPES) | top_type.rlike(r"^DECIMAL\(\d+,0\)$"))
              & top_int.isNotNull() & (top_int >= 0))
    reason = (F.when(v.isNull() | ~_type(v).startswith("OBJECT<"), F.lit("malformed_json"))
              .when(feats.isNull(), F.lit("missing_features"))
              .when(F.is_variant_null(feats) | fmap.isNull(), F.lit("bad_features"))
              .when(~_all_valid(values), F.lit("bad_value"))
              .when(is_explain & top.isNotNull() & ~F.coalesce(top_ok, F.lit(False)), F.lit("bad_top_n")))
    ok = F.col("reject_reason").isNull()
    top_n = F.when(ok & is_explain, F.coalesce(F.when(top.isNotNull(), top_int), F.lit(DEFAULT_TOP_N)))
    return once(read, "reject_reason", reason).select(
        *requests.columns, F.when(ok, values).alias("features"), top_n.cast("int").alias("top_n"), "reject_reason")


def _marked(text: Column) -> Column:
    """The text as the first item of a JSON list whose second is the text's hash."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _unmarked(both: Column, text: Column) -> Column:
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(both, "$[0]", "variant"))


def whole_json(text: Column) -> Column:
    """The text's JSON value; NULL if the text is malformed or goes on after one value.

    The parser stops after the first value. So the text is read as the first item of a list whose
    second is its hash: if that hash is not the second item, the text held something else.
    """
    return _unmarked(_marked(text), text)


def features_from_json(text: Column) -> Column:
    """The feature map in a JSON text of its own, as the log keeps it; NULL unless it is an object of valid values."""
    v = whole_json(text)
    fmap = F.try_variant_get(v, "$", "map<string,variant>")
    values = _values(fmap)
    return F.when(_type(v).startswith("OBJECT<") & _all_valid(values), values)


def aligned_value(features: Column, name: str) -> Column:
    """The request's value under exactly ``name``, or 0 when absent."""
    return F.coalesce(F.try_element_at(features, F.lit(name)), F.lit(0.0))


def model_value_sql(features_column: str, name: str, categorical: dict[str, list[str]]) -> str:
    """SQL of a model input from a map of request features.

    A number is the request's value, or 0 when absent. A model that was fitted with
    ``age_group`` gets the level number of the request's ``bd``, as the feature table
    would have it, unless the request gives the number itself; without either it is
    the number of ``unknown``.
    """
    from lapse.operators.members import AGE_GROUPS, UNKNOWN
    from lapse.operators.trees import sql_string

    def given(key: str) -> str:
        return f"try_element_at(`{features_column}`, {sql_string(key)})"

    if name not in categorical:
        return f"coalesce({given(name)}, 0.0D)"
    unknown = f"{categorical[name].index(UNKNOWN)}.0D"
    if name != "age_group":
        return f"coalesce({given(name)}, {unknown})"
    groups = " ".join(f"WHEN least({given('bd')}, 100) <= {upper} THEN {categorical[name].index(label)}.0D" for label, upper in AGE_GROUPS)
    return f"coalesce({given(name)}, CASE WHEN coalesce({given('bd')}, 0) <= 0 THEN {unknown} {groups} ELSE {unknown} END)"


def features_json(features: Column) -> Column:
    """JSON text of the feature map; NULL for an empty map."""
    return F.when(F.size(features) > 0, F.to_json(features))
