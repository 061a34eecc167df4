import datetime as dt
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in df.collect()), key=repr)


def duckdb_rows(sql, root, tables, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(normalise(d[c]) for c in columns))
    return sorted(out, key=repr)


def raw_posts(spark, rows):
    """Raw records from dictionaries with some of the fields, texts and people made up by the caller."""
    from pyspark.sql.types import StringType, StructField, StructType

    from tidings.schemas import RAW_POST_SCHEMA

    schema = StructType(RAW_POST_SCHEMA.fields + [StructField("source_file", StringType())])

    def fill(value, kind):
        if value is None or not isinstance(kind, StructType):
            return value
        return tuple(fill(value.get(f.name), f.dataType) for f in kind.fields)

    return spark.createDataFrame([fill({"source_file": "drop/2021-01-04/a.json", **r}, schema) for r in rows], schema)


def posted(day, hour=12):
    """Post time in the stream's own form."""
    return dt.datetime.combine(day, dt.time(hour), dt.timezone.utc).strftime("%a %b %d %H:%M:%S +0000 %Y")
