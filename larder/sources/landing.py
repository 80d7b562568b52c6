"""Landed NDJSON objects: discovery, routing, strict loading and raw appends.

A landed object is either a single ``<table>_<yyyyMMdd>.ndjson`` object or a
directory of that name holding part files (as Spark writes it).  Objects are
handled as a DataFrame of lines ``(path, line_no, value)``; :func:`read_landed`
builds it from files, and every later step is a distributed transformation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StringType, \
    StructType, TimestampType

from larder import schemas
from larder.functions.text import parse_decimal_comma

LINE_COLUMNS = ["path", "line_no", "value"]


# -- reading objects as numbered lines ---------------------------------------------

def read_landed(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Read every object below ``root`` as ``(path, line_no, value)``.

    Files are split across tasks as usual.  Line numbers are made exact per
    file without gathering a file in one task: each split counts its lines,
    a running sum over the (few) splits of a file gives each split's offset,
    and a line's number is that offset plus its position in the split.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .text(root)
           .select(F.col("value"), F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block")))
    # Spark reports paths percent-encoded; a plus sign stands for itself there.
    return number_lines(raw, F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))


def read_landed_batch(spark: SparkSession, root: str, stamp: str) -> DataFrame:
    """Read only the objects below ``root`` (files or folders of part files) of one date stamp.

    The names select them before anything is read, so the cost does not grow with the
    landing history.  Without such an object the result is empty.
    """
    try:
        return read_landed(spark, f"{root.rstrip('/')}/*_{stamp}.ndjson")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, line_no int, value string")


def number_lines(raw: DataFrame, path: Column | None = None) -> DataFrame:
    """Number the lines of text read with ``path`` and ``block`` (split start) columns.

    ``path`` is what the result calls an object, derived from the column of that name.  It is
    worked out once per split, and so are later filters on it.  The splits, which the scan
    plans anyway, are broadcast, so no line is shuffled.
    """
    raw = raw.withColumn("seq", F.monotonically_increasing_id())
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"),
                                              F.min("seq").alias("first_seq"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # As a window's result, the name isn't worked out again for every line when a later step filters by it.
    name = F.min(F.col("path") if path is None else path).over(Window.partitionBy("path"))
    offsets = blocks.select("block", F.col("path").alias("file"), name.alias("path"),
                            (F.coalesce(F.sum("n").over(w), F.lit(0)) - F.col("first_seq") + 1).alias("shift"))
    return raw.withColumnRenamed("path", "file").join(F.broadcast(offsets), ["file", "block"]).select(
        "path", (F.col("seq") + F.col("shift")).cast("int").alias("line_no"), "value")


# -- names, discovery and routing --------------------------------------------------------

def object_name(path: Column | str = "path", extension: str = ".ndjson") -> Column:
    """The name an object is known by: its own file name if that has the extension, else
    that of the nearest directory above it that does, at any depth; without one, its own."""
    p = F.col(path) if isinstance(path, str) else path
    base = F.substring_index(p, "/", -1)
    return F.when(base.endswith(extension), base).otherwise(F.coalesce(F.nullif(directory_name(p, extension), F.lit("")), base))


def directory_name(path: Column | str = "path", extension: str = ".ndjson") -> Column:
    """The nearest directory above an object whose name has the extension, or ''."""
    return F.regexp_extract(path, rf"(?s)^(?:.*/)?([^/]*{re.escape(extension)})/", 1)


def objects(lines: DataFrame) -> DataFrame:
    """Distinct object paths with their line counts."""
    return lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))


def discover_batch(objs: DataFrame, prefix: str, stamp: str, separator: str = "") -> DataFrame:
    """Objects under ``prefix`` landed for the batch ``stamp`` (``yyyyMMdd``).

    Selected if the object's own name ends in ``<separator><stamp>.ndjson``,
    or, for a part file, its directory's name does.  Case matters; dashed
    dates do not match.
    """
    return objs.filter(F.col("path").startswith(prefix) & selected_for(stamp, separator))


def selected_for(stamp: str, separator: str = "", path: str = "path") -> Column:
    """True for objects of the batch ``stamp``: the object's own name, or for a
    part file its directory's name, ends in ``<separator><stamp>.ndjson``."""
    suffix = f"{separator}{stamp}.ndjson"
    return F.regexp_extract(path, r"([^/]*)$", 1).endswith(suffix) | directory_name(path).endswith(suffix)


def route_kind(path: Column | str = "path") -> Column:
    """The schema kind of an object by substring of its name, first rule first;
    NULL when no rule matches or the name is not ``*.ndjson``."""
    name = object_name(path)
    kind = F.lit(None).cast("string")
    for needle, k in reversed(schemas.ROUTES):
        kind = F.when(name.contains(needle), F.lit(k)).otherwise(kind)
    return F.when(name.endswith(".ndjson"), kind)


def route_files(objs: DataFrame) -> DataFrame:
    """Name each ``.ndjson`` object's table, schema kind and key column.

    ``table_name`` is the name without ``.ndjson`` and a trailing ``_`` plus
    eight digits.  The schema is chosen by substring of the name, first rule
    first; names that match no rule get NULLs and are not loaded.
    """
    name = object_name()
    kind = route_kind()
    key = F.lit(None).cast("string")
    for k, column in schemas.KEY_COLUMNS.items():
        key = F.when(kind == k, F.lit(column)).otherwise(key)
    table = F.regexp_replace(F.regexp_replace(name, r"\.ndjson$", ""), r"_[0-9]{8}$", "")
    return objs.filter(name.endswith(".ndjson")).select(
        "path", table.alias("table_name"), kind.alias("schema"), key.alias("key_column"),
        *[c for c in objs.columns if c not in ("path",)])


def read_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.ndjson`` objects, without empty lines (a line of spaces stays)."""
    return lines.filter(object_name().endswith(".ndjson") & (F.col("value") != "")) \
        .select(*LINE_COLUMNS)


# -- strict checking of one JSON value against a schema ----------------------------------
#
# The checks are generated as one SQL expression per schema kind (plain string
# building, parsed once by Spark) over a VARIANT parsed once per line.  Members
# are reached by path, which is a binary search inside the variant; a struct
# level converts to a map only to list its member names.

_INTEGER_KINDS = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"
_NUMBER_RE = r"^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"
_INTEGER_RE = r"^\\s*[+-]?[0-9]+\\s*$"


def _member(e: str, name: str) -> str:
    return f"""try_variant_get({e}, "$['{name}']", 'variant')"""


def _absent_sql(e: str) -> str:
    return f"({e} IS NULL OR coalesce(is_variant_null({e}), false))"


def _is_object(e: str) -> str:
    return f"(try_variant_get({e}, '$', 'struct<>') IS NOT NULL)"


def _array(e: str) -> str:
    return f"try_variant_get({e}, '$', 'array<variant>')"


def _or(parts: Sequence[str]) -> str:
    return "(" + " OR ".join(f"coalesce({p}, false)" for p in parts) + ")" if parts else "false"


def _nested(dtype: DataType) -> bool:
    return isinstance(dtype, (StructType, ArrayType))


def unknown_fields_sql(e: str, dtype: DataType, depth: int = 0) -> str:
    """SQL: true if the value, at any depth, has an object member the schema lacks."""
    if isinstance(dtype, StructType):
        names = ", ".join(f"'{f.name}'" for f in dtype.fields)
        k = f"k{depth}"
        parts = [f"exists(map_keys(try_variant_get({e}, '$', 'map<string,variant>')), "
                 f"{k} -> NOT ({k} IN ({names})))"]
        parts += [unknown_fields_sql(_member(e, f.name), f.dataType, depth + 1)
                  for f in dtype.fields if _nested(f.dataType)]
        return _or(parts)
    if isinstance(dtype, ArrayType) and _nested(dtype.elementType):
        x = f"x{depth}"
        return f"coalesce(exists({_array(e)}, {x} -> {unknown_fields_sql(x, dtype.elementType, depth + 1)}), false)"
    return "false"


def bad_types_sql(e: str, dtype: DataType, lenient: Sequence[str] = (), depth: int = 0) -> str:
    """SQL: true if a value does not fit the declared type.

    Numbers may be quoted if the text parses; a fractional value does not fit
    an integer.  Members named in ``lenient`` accept any scalar (their text is
    repaired on load, unparseable text becoming NULL).
    """
    if isinstance(dtype, StructType):
        parts = [f"(NOT {_absent_sql(e)} AND NOT {_is_object(e)})"]
        for f in dtype.fields:
            m = _member(e, f.name)
            if f.name in lenient:
                parts.append(f"({_is_object(m)} OR {_array(m)} IS NOT NULL)")
            else:
                parts.append(bad_types_sql(m, f.dataType, (), depth + 1))
        return _or(parts)
    if isinstance(dtype, ArrayType):
        x = f"x{depth}"
        return _or([f"(NOT {_absent_sql(e)} AND {_array(e)} IS NULL)",
                    f"exists({_array(e)}, {x} -> {bad_types_sql(x, dtype.elementType, (), depth + 1)})"])
    kind = f"schema_of_variant({e})"
    text = f"try_variant_get({e}, '$', 'string')"
    if isinstance(dtype, LongType):
        number = f"try_variant_get({e}, '$', 'double')"
        return (f"NOT ({_absent_sql(e)} OR {kind} IN {_INTEGER_KINDS} OR "
                f"(({kind} LIKE 'DECIMAL%' OR {kind} = 'DOUBLE') AND {number} = floor({number}) "
                f"AND try_variant_get({e}, '$', 'bigint') IS NOT NULL) OR "
                f"({kind} = 'STRING' AND {text} RLIKE '{_INTEGER_RE}' "
                f"AND try_cast(trim({text}) AS BIGINT) IS NOT NULL))")
    if isinstance(dtype, DoubleType):
        return (f"NOT ({_absent_sql(e)} OR {kind} IN {_INTEGER_KINDS} OR {kind} IN ('DOUBLE', 'FLOAT') "
                f"OR {kind} LIKE 'DECIMAL%' OR ({kind} = 'STRING' AND {text} RLIKE '{_NUMBER_RE}'))")
    if isinstance(dtype, TimestampType):
        return (f"NOT ({_absent_sql(e)} OR ({kind} = 'STRING' AND "
                f"try_cast({text} AS TIMESTAMP) IS NOT NULL))")
    if isinstance(dtype, StringType):
        return f"({_is_object(e)} OR {_array(e)} IS NOT NULL)"
    return "false"


# Fields whose text is repaired rather than rejected, per schema kind.
LENIENT_NUMBERS = {"registry": ["mengde"]}


def line_problem_sql(v: str, kind: str) -> str:
    """SQL over a parsed line ``v`` (a VARIANT, NULL if not JSON): why it does not
    load ('not_json', 'unknown_field', 'bad_type'), or NULL when it fits."""
    dtype = schemas.schema(kind)
    return (f"CASE WHEN NOT coalesce({_is_object(v)}, false) THEN 'not_json' "
            f"WHEN {unknown_fields_sql(v, dtype)} THEN 'unknown_field' "
            f"WHEN {bad_types_sql(v, dtype, LENIENT_NUMBERS.get(kind, ()))} THEN 'bad_type' END")


def line_problem(v: Column | str, kind: str) -> Column:
    """Why a parsed line does not load, or NULL; ``v`` names a VARIANT column."""
    name = v if isinstance(v, str) else "_v"
    expr = F.expr(line_problem_sql(f"`{name}`", kind))
    return expr


def typed_record(v: Column, kind: str) -> list[Column]:
    """The members of a parsed line cast to the schema of ``kind``; arrays never NULL."""
    dtype = schemas.schema(kind)
    cols = []
    for f in dtype.fields:
        sub = F.try_variant_get(v, f"$['{f.name}']", "variant")
        if f.name in LENIENT_NUMBERS.get(kind, ()):
            c = F.when(F.schema_of_variant(sub) == "STRING",
                       parse_decimal_comma(F.try_variant_get(sub, "$", "string"))) \
                .otherwise(F.try_variant_get(sub, "$", "double"))
        else:
            c = F.try_variant_get(sub, "$", f.dataType.simpleString())
        if isinstance(f.dataType, ArrayType):
            c = F.coalesce(c, F.array().cast(f.dataType))
        cols.append(c.alias(f.name))
    return cols


# -- loading -----------------------------------------------------------------------------

def check_objects(lines: DataFrame, kinds: Sequence[str] = tuple(schemas.SCHEMAS_ORDER)) -> DataFrame:
    """Per routed object: its status, rows, first bad line and reason.

    ``lines`` are the non-empty lines (:func:`read_lines`) of the objects to
    load.  Each line is routed by its own path, so no line is shuffled to
    find its schema; only the per-object verdict is aggregated.  A single bad
    line rejects the whole object.  Every line is parsed once and checked
    against its own schema only.
    """
    routed = lines.filter(route_kind().isin(list(kinds)))
    if len(kinds) == 1:
        problem = line_problem_sql("`_v`", kinds[0])
    else:
        routed = routed.withColumn("schema", route_kind())
        problem = "CASE " + " ".join(f"WHEN schema = '{kind}' THEN {line_problem_sql('`_v`', kind)}" for kind in kinds) + " END"
    checked = routed.withColumn("_v", F.try_parse_json("value")).select("path", "line_no", F.expr(problem).alias("problem"))
    agg = checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("problem").isNotNull(), F.struct("line_no", "problem"))).alias("bad"))
    return agg.select(
        "path", route_kind().alias("schema"),
        F.when(F.col("bad").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("bad").isNull(), F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.col("bad.line_no").alias("first_bad_line"), F.col("bad.problem").alias("reason"))


def accepted_records(lines: DataFrame, status: DataFrame, kind: str,
                     keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """The lines of accepted objects of one schema kind, typed by that schema."""
    ok = status.filter((F.col("status") == "loaded") & (F.col("schema") == kind)).select("path")
    return lines.join(ok, "path", "left_semi").select(
        *keep, *typed_record(F.try_parse_json("value"), kind))


def append_raw(df: DataFrame, table_path: str, batch_date: str | None = None,
               replace: bool = False) -> None:
    """Append a batch to a raw table partitioned by ``batch_date``, without dedup.

    With ``replace=True`` only the partitions present in the batch are
    overwritten (dynamic partition overwrite), which makes a reload idempotent.
    """
    out = df if batch_date is None else df.withColumn("batch_date", F.lit(batch_date).cast("date"))
    writer = out.write.partitionBy("batch_date")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(table_path)


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, keeping NULL fields, replacing the target.

    Timestamps are written as ISO-8601 UTC with microseconds.
    """
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("timeZone", "UTC")
     .json(path))


def scan_csv(lines: DataFrame, prefix: str) -> DataFrame:
    """Records of every ``.csv`` object under ``prefix``, at any depth.

    The first line of an object is its header; later non-empty lines are
    comma-separated records.  Returns ``path, line_no, fields`` (a map from
    header name to text).
    """
    csv = lines.filter(F.col("path").startswith(prefix) & F.col("path").endswith(".csv"))
    headers = csv.filter(F.col("line_no") == 1).select("path", F.split("value", ",").alias("header"))
    body = csv.filter((F.col("line_no") > 1) & (F.col("value") != ""))
    pairs = F.filter(F.arrays_zip(F.col("header").alias("k"), F.split("value", ",").alias("v")),
                     lambda e: e["k"].isNotNull())
    return body.join(headers, "path").select("path", "line_no",
                                             F.map_from_entries(pairs).alias("fields"))


def read_csv_uploads(spark: SparkSession, prefix: str) -> DataFrame:
    """Every ``*.csv`` object below ``prefix``, at any depth, as rows.

    Each file's first line is its header; the source path is kept as ``path``.
    """
    return (spark.read.option("header", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv").csv(prefix)
            .withColumn("path", F.col("_metadata.file_path")))
