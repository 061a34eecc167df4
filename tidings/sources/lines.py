"""Raw JSON lines of a weekly drop: classify each line and parse post lines
into the raw post shape.

Parsing uses Spark's VARIANT type (``try_parse_json``), a strict JSON parser
that runs on the JVM, and then reads each field with a declared type from
:data:`POST_LINE_FIELDS`; nothing is inferred.  Numbers sent as digit strings
are read as integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.schemas import EMBEDDED_POST_STRUCT, EXTENDED_STRUCT, USER_STRUCT

_WS_CLASS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_BOM = r"\x{feff}"

# Kinds a line can have.
POST, NOTICE, BLANK, MALFORMED, NOT_A_POST = "post", "notice", "blank", "malformed", "not_a_post"



def _present(v: Column, path: str) -> Column:
    """The path exists and is not JSON null."""
    sub = F.try_variant_get(v, path, "variant")
    return sub.isNotNull() & (F.schema_of_variant(sub) != "VOID")


def _user(v: Column, prefix: str) -> Column:
    fields = [
        F.try_variant_get(v, f"{prefix}.{f.name}", f.dataType.simpleString()).alias(f.name)
        for f in USER_STRUCT.fields
    ]
    present = _present(v, prefix)
    return F.when(present, F.struct(*fields))


def _extended(v: Column, prefix: str) -> Column:
    present = _present(v, prefix)
    return F.when(present, F.struct(F.try_variant_get(v, f"{prefix}.full_text", "string").alias("full_text")))


def _embedded(v: Column, prefix: str) -> Column:
    present = _present(v, prefix)
    return F.when(
        present,
        F.struct(
            F.try_variant_get(v, f"{prefix}.text", "string").alias("text"),
            _extended(v, f"{prefix}.extended_tweet").alias("extended_tweet"),
            _user(v, f"{prefix}.user").alias("user"),
        ),
    )


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``body`` (line without one leading byte-order mark and surrounding
    whitespace), ``v`` (parsed VARIANT or null) and ``kind``:

    * ``blank``      -- nothing but whitespace and byte-order marks;
    * ``malformed``  -- not a single valid JSON value;
    * ``notice``     -- an object with a ``delete`` or ``limit`` key;
    * ``post``       -- an object whose ``id`` is an integer or a digit string;
    * ``not_a_post`` -- any other valid JSON.
    """
    raw = F.col(line_col)
    body = F.regexp_replace(
        F.regexp_replace(raw, f"^{_BOM}", ""), f"^[{_WS_CLASS}]+|[{_WS_CLASS}]+$", ""
    )
    # an object with a repeated key is valid JSON; its last value counts
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value.  Inside a list and inside an object
    # anything after it is an error in at least one of the two.
    listed, named = (F.try_parse_json(F.concat(F.lit(a), "body", F.lit(b))) for a, b in (("[", "]"), ('{"a":', "}")))
    single = F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))
    # as a generated column the value is parsed once; a filter on the kind would
    # otherwise repeat the parsing wherever the kind's rules mention it
    df = lines.withColumn("body", body).withColumn("v", F.explode(F.array(single)))
    v = F.col("v")
    shape = F.schema_of_variant(v)
    is_object = shape.startswith("OBJECT")
    id_shape = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    id_text = F.try_variant_get(v, "$.id", "string")
    id_ok = (id_shape == "BIGINT") | (
        id_shape.rlike(r"^DECIMAL\(\d+,0\)$") & F.try_variant_get(v, "$.id", "bigint").isNotNull()
    ) | ((id_shape == "STRING") & id_text.rlike(r"^[0-9]+$") & F.try_variant_get(v, "$.id", "bigint").isNotNull())
    has_notice_key = F.try_variant_get(v, "$.delete", "variant").isNotNull() | F.try_variant_get(
        v, "$.limit", "variant"
    ).isNotNull()
    blank = F.regexp_replace(raw, f"[{_WS_CLASS}{_BOM}]+", "") == ""
    kind = (
        F.when(blank, F.lit(BLANK))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(is_object & has_notice_key, F.lit(NOTICE))
        .when(is_object & id_ok, F.lit(POST))
        .otherwise(F.lit(NOT_A_POST))
    )
    return df.withColumn("kind", kind)


def parse_post_lines(classified: DataFrame) -> DataFrame:
    """Post lines of :func:`classify_lines` in the raw post shape (``id``,
    ``created_at``, ..., ``quoted_status``), keeping the other input columns."""
    v = F.col("v")
    keep = [c for c in classified.columns if c not in ("v", "body", "kind")]
    return classified.where(F.col("kind") == POST).select(
        *keep,
        F.try_variant_get(v, "$.id", "bigint").alias("id"),
        F.try_variant_get(v, "$.created_at", "string").alias("created_at"),
        F.try_variant_get(v, "$.lang", "string").alias("lang"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        _extended(v, "$.extended_tweet").cast(EXTENDED_STRUCT).alias("extended_tweet"),
        _user(v, "$.user").cast(USER_STRUCT).alias("user"),
        _embedded(v, "$.retweeted_status").cast(EMBEDDED_POST_STRUCT).alias("retweeted_status"),
        _embedded(v, "$.quoted_status").cast(EMBEDDED_POST_STRUCT).alias("quoted_status"),
    )


def delete_notices(classified: DataFrame) -> DataFrame:
    """Delete notices of :func:`classify_lines` as ``(deleted_id, deleted_user_id)``
    plus the other input columns; ids may be integers or digit strings."""
    v = F.col("v")
    keep = [c for c in classified.columns if c not in ("v", "body", "kind")]
    deleted = F.try_variant_get(v, "$.delete.status.id", "bigint")
    return (
        classified.where((F.col("kind") == NOTICE))
        .select(
            *keep,
            deleted.alias("deleted_id"),
            F.try_variant_get(v, "$.delete.status.user_id", "bigint").alias("deleted_user_id"),
        )
        .where(F.col("deleted_id").isNotNull())
    )
