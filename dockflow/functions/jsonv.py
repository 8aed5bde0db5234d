"""JSON typing on Spark variants.

Feed records must be checked by their JSON type: ``5``, ``5.0``, ``"5"``,
``null`` and an absent key are five different cases for the validators. Typed
``from_json`` folds several of them into NULL, so records stay variants until
they are classified. ``schema_of_variant`` reports integers as ``BIGINT``,
numbers with a fraction or exponent as ``DECIMAL(p,s)`` or ``DOUBLE``, JSON
null as ``VOID``, and an absent path is SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def parse(text: Column) -> Column:
    """Parse JSON text to a variant; NULL when the text is null or malformed."""
    return F.try_parse_json(text)


def get(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def get_array(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL unless an array."""
    return F.try_variant_get(v, path, "array<variant>")


def kind(x: Column) -> Column:
    """JSON type of a variant value: absent, null, integer, number, string,
    boolean, object or array."""
    t = F.schema_of_variant(x)
    return (F.when(x.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit("number"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("other")))


def as_string(x: Column) -> Column:
    """A JSON string, else NULL."""
    return F.when(kind(x) == "string", F.try_variant_get(x, "$", "string"))


def typed_fields(df: DataFrame, fields: dict[str, Column], carry: list[str],
                 keep_variants: bool = False) -> DataFrame:
    """Type several variant fields at once, each computed exactly once.

    For every ``name`` in ``fields`` the result carries ``name_kind`` (see
    :func:`kind`), ``name_num`` (double of a JSON number), ``name_int``
    (bigint of a JSON integer), ``name_str`` (a JSON string) and ``name_json``
    (the value as JSON text). Extraction, type inspection and conversion are
    separate projections: one projection holding every use would make Spark
    evaluate the shared sub-expressions (and the JSON parse beneath them) once
    per use. With ``keep_variants`` the raw values stay as ``_v_<name>``.
    """
    s1 = df.select(*carry, *[c.alias(f"_v_{n}") for n, c in fields.items()])
    s2 = s1.select("*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_s_{n}") for n in fields])
    out = []
    for n in fields:
        v, t = F.col(f"_v_{n}"), F.col(f"_s_{n}")
        k = (F.when(v.isNull(), F.lit("absent"))
             .when(t == "VOID", F.lit("null"))
             .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
             .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit("number"))
             .when(t == "STRING", F.lit("string"))
             .when(t == "BOOLEAN", F.lit("boolean"))
             .when(t.startswith("OBJECT"), F.lit("object"))
             .when(t.startswith("ARRAY"), F.lit("array"))
             .otherwise(F.lit("other")))
        is_int = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        is_num = is_int | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        out += [k.alias(f"{n}_kind"),
                F.when(is_num, F.try_variant_get(v, "$", "double")).alias(f"{n}_num"),
                F.when(is_int, F.try_variant_get(v, "$", "bigint")).alias(f"{n}_int"),
                F.when(t == "STRING", F.try_variant_get(v, "$", "string")).alias(f"{n}_str"),
                F.to_json(v).alias(f"{n}_json")]
    kept = [f"_v_{n}" for n in fields] if keep_variants else []
    return s2.select(*carry, *out, *kept)


def has_key(records: Column, key: str) -> Column:
    """True when at least one element of ``records`` carries ``key``."""
    return F.exists(records, lambda r: get(r, f"$.{key}").isNotNull())


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, for conditions on values
    computed from parsed payloads.

    A plain filter would be pushed below the staged projections with every
    computed column substituted by its expression, so the payload would be
    parsed again for each reference in the predicate. Expressed as the
    explode of a zero-or-one element array, the condition is evaluated once,
    on the computed columns, after the parse.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    kept = F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type(df))))
    return df.select(F.explode(kept).alias("_row")).select("_row.*")


def row_type(df: DataFrame):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
