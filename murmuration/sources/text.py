"""Delimited-text sources: numbered lines, and typed parsers over them.

Text arrives as files of lines. ``read_lines`` turns files into rows of
``(file_name, line_no, line)`` without sending any file through one task;
the parsers below turn such rows into typed tables under three policies:

* strict:  every line must be good, otherwise the whole load fails;
* lenient: every non-empty line becomes a row, bad fields become null;
* guarded: malformed lines and headers are skipped silently.

``parse_delimited`` maps field i of a line to column i of a schema under
any policy. Fields split on a literal separator without quoting;
``drop_trailing_empty`` drops trailing empty fields before counting, and
``trim`` removes every character up to U+0020 around each field. Integers
must be base-10 as they stand; doubles accept decimal and scientific
notation, NaN and Infinity. The table-specific parsers below are settings of
it. ``read_delimited`` applies the same parsing to files.

All parsing is built from column expressions, so it runs inside generated
code with no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from murmuration.functions.text import (drop_trailing_cr, field,
                                        fields_without_trailing_empties,
                                        java_trim, parse_double, parse_int,
                                        parse_long, split_fields)
from murmuration.schemas import ACTIVITY, PROFILES

LINE_KEY = ("file_name", "line_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as ``file_name, line_no, line``.

    Lines end at ``\n`` only, so a line keeps a trailing carriage return.

    Each split of a file is read by its own task; line numbers are the
    position within the split plus the line count of the file's earlier
    splits, computed from a per-split summary table.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    blocks = (raw.groupBy("_path", "_block")
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (raw.join(blocks, ["_path", "_block"])
            .select("file_name",
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
                    "line"))


# --- generic delimited parsing ----------------------------------------------

POLICIES = ("strict", "lenient", "guarded")


def _parse(text: Column, data_type) -> Column:
    if isinstance(data_type, LongType):
        return parse_long(text)
    if isinstance(data_type, IntegerType):
        return parse_int(text)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, StringType):
        return text
    raise TypeError(f"unsupported column type {data_type.simpleString()}")


def parse_delimited(lines: DataFrame, schema: StructType, sep: str = ",", policy: str = "lenient",
                    min_fields: int | None = None, max_fields: int | None = None,
                    header: tuple[int, str] | None = None, required: Sequence[str] | None = None,
                    trim: bool = False, drop_trailing_empty: bool | None = None,
                    empty_text_as_null: bool | None = None) -> DataFrame:
    """Typed rows (``file_name, line_no`` plus the schema's columns) from a
    table of ``file_name, line_no, line``."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    body = drop_trailing_cr("line")
    if drop_trailing_empty is None:
        drop_trailing_empty = policy != "lenient"
    fields = fields_without_trailing_empties(body, sep) if drop_trailing_empty else split_fields(body, sep)
    if empty_text_as_null is None:
        empty_text_as_null = policy == "lenient"
    n = len(schema.fields)

    def raw(i: int) -> Column:
        v = field(fields, i + 1)
        return java_trim(v) if trim else v

    values = []
    for i, f in enumerate(schema.fields):
        v = raw(i)
        if isinstance(f.dataType, StringType) and empty_text_as_null:
            v = F.when(v != "", v)
        values.append(_parse(v, f.dataType).alias(f.name))
    parsed = lines.select("file_name", "line_no", F.size(fields).alias("_n"),
                          (body == "").alias("_empty"), *values,
                          *([java_trim(field(fields, header[0])).alias("_head")] if header else []))
    numeric = [f.name for f in schema.fields if not isinstance(f.dataType, StringType)]
    if policy == "lenient":
        out = parsed.filter(~F.col("_empty"))
    elif policy == "strict":
        good = F.col("_n") >= n
        for c in numeric:
            good = good & F.col(c).isNotNull()
        failure = F.raise_error(F.concat(F.lit("malformed line "), F.col("file_name"), F.lit(":"),
                                         F.col("line_no").cast("string")))
        out = parsed.filter(F.when(good, F.lit(True)).otherwise(failure.cast("boolean")))
    else:
        keep = F.col("_n") >= (min_fields if min_fields is not None else n)
        if max_fields is not None:
            keep = keep & (F.col("_n") <= max_fields)
        if header:
            keep = keep & (F.coalesce(F.col("_head"), F.lit("")) != F.lit(header[1]))
        for c in (numeric if required is None else required):
            keep = keep & F.col(c).isNotNull()
        out = parsed.filter(keep)
    return out.select("file_name", "line_no", *[f.name for f in schema.fields])


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   policy: str = "lenient", **options) -> DataFrame:
    """``parse_delimited`` over the lines of the text files at ``path``."""
    return parse_delimited(read_lines(spark, path), schema, sep, policy, **options)


def read_table_file(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """A table written as text: one field per column, an empty one for null.

    The read fails on a line with another number of fields, a carriage return
    or a number that can't be parsed.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed line in {path}: "), "line"))

    def row(fields: Column) -> Column:
        given = [F.nullif(field(fields, i + 1), F.lit("")) for i in range(len(schema.fields))]
        values = [_parse(v, f.dataType) for v, f in zip(given, schema.fields)]
        good = (F.size(fields) == len(schema.fields)) & ~F.contains("line", F.lit("\r"))
        for v, value in zip(given, values):
            good = good & (v.isNull() | value.isNotNull())
        return F.when(good, F.struct(*[v.alias(f.name) for v, f in zip(values, schema.fields)])).otherwise(failure)

    # As the argument of a function, the fields of a line are split once, not for every use.
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lines.select(F.inline(F.transform(F.array(F.split("line", re.escape(sep), -1)), row)))


# --- activity lines: ActionId,ByWho,WhatPage,ActionType,ActionTime ---------

_ACTIVITY_HEADER_TOKEN = "WhatPage"


def parse_activity_strict(lines: DataFrame) -> DataFrame:
    """Typed activity rows; the load fails on the first line that lacks a
    field or holds an unparsable number (fields after the fifth are ignored)."""
    return parse_delimited(lines, ACTIVITY, ",", "strict")


def parse_activity_lenient(lines: DataFrame) -> DataFrame:
    """One typed row per non-empty line: missing, empty or unparsable fields
    become null; fields after the fifth are dropped."""
    return parse_delimited(lines, ACTIVITY, ",", "lenient")


def activity_line_checks(lines: DataFrame) -> DataFrame:
    """Every line with its guarded parse, ``valid`` and a ``reason`` when not.

    A line is valid when, after losing one trailing carriage return and its
    trailing empty fields, it has exactly five fields, its trimmed third field
    is not the header token, and fields 1, 2, 3 and 5 are trimmed integers.
    """
    f = fields_without_trailing_empties(drop_trailing_cr("line"))
    n = F.size(f)
    trimmed = [java_trim(field(f, i)) for i in range(1, 6)]
    out = lines.select(
        "file_name", "line_no", "line",
        parse_long(trimmed[0]).alias("action_id"),
        parse_long(trimmed[1]).alias("by_who"),
        parse_long(trimmed[2]).alias("what_page"),
        trimmed[3].alias("action_type"),
        parse_long(trimmed[4]).alias("action_time"),
        n.alias("_fields"),
        (trimmed[2] == F.lit(_ACTIVITY_HEADER_TOKEN)).alias("_header"))
    numbers_ok = (F.col("action_id").isNotNull() & F.col("by_who").isNotNull()
                  & F.col("what_page").isNotNull() & F.col("action_time").isNotNull())
    reason = (F.when(F.col("_fields") != 5,
                     F.concat(F.lit("expected 5 fields, found "), F.col("_fields").cast("string")))
              .when(F.col("_header"), F.lit("header line"))
              .when(~numbers_ok, F.lit("unparsable number")))
    return out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop(
        "_fields", "_header")


def parse_activity_guarded(lines: DataFrame) -> DataFrame:
    """Typed, trimmed rows of the valid activity lines; others are skipped."""
    return parse_delimited(lines, ACTIVITY, ",", "guarded", min_fields=5, max_fields=5,
                           header=(3, _ACTIVITY_HEADER_TOKEN), trim=True)


# --- profile lines: ID,NickName,JobTitle,RegionCode,FavoriteHobby -----------

def parse_profiles_guarded(lines: DataFrame) -> DataFrame:
    """Trimmed profile rows of lines with at least five fields and a numeric
    id; headers and short lines are skipped. An empty job title is null."""
    rows = parse_delimited(lines, PROFILES, ",", "guarded", min_fields=5, required=["id"], trim=True)
    return rows.withColumn("job_title", F.when(F.col("job_title") != "", F.col("job_title")))


def parse_profiles_lenient(lines: DataFrame) -> DataFrame:
    """One row per non-empty profile line; missing, empty or unparsable
    fields become null, text is kept as it stands."""
    return parse_delimited(lines, PROFILES, ",", "lenient")


# --- point lines: w,x,y,z ---------------------------------------------------

def parse_points(lines: DataFrame, cols=("w", "x", "y", "z")) -> DataFrame:
    """Points from lines whose first four comma fields are numbers (trimmed;
    NaN and Infinity allowed); short or unparsable lines are skipped."""
    f = split_fields("line")
    values = [parse_double(field(f, i + 1)).alias(c) for i, c in enumerate(cols)]
    cond = F.size(f) >= len(cols)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return lines.select("file_name", "line_no", F.size(f).alias("_n"), *values).filter(cond).drop("_n")


# --- centre lines: id,w,x,y,z or id<TAB>w,x,y,z -----------------------------

class CenterFileError(ValueError):
    """A centre file with an unparsable number, a repeated id or no centre."""


def parse_centers(lines: DataFrame, file_name: str | None = None,
                  cols=("w", "x", "y", "z")) -> DataFrame:
    """Starting centres of one file, in file order, with ``seed_order``.

    Blank lines and lines with fewer than four values are skipped. Raises
    ``CenterFileError`` on an unparsable value, a repeated id or no centre.
    A centre file holds the k starting centres, so it is checked on the
    driver before any clustering starts.
    """
    if file_name is not None:
        lines = lines.filter(F.col("file_name") == F.lit(file_name))
    line = F.col("line")
    tabbed = F.instr(line, "\t") > 0
    tab_id = F.substring_index(line, "\t", 1)
    tab_rest = F.expr("substring(line, instr(line, '\t') + 1)")
    comma_fields = split_fields(line)
    cluster_id = F.when(tabbed, tab_id).otherwise(field(comma_fields, 1))
    values = F.when(tabbed, split_fields(tab_rest)).otherwise(F.slice(comma_fields, 2, 1_000_000))
    kept = (lines.filter(F.trim(line) != "")
            .select("line_no", cluster_id.alias("cluster_id"), values.alias("_values"))
            .filter(F.size("_values") >= len(cols)))
    kept = kept.select("line_no", "cluster_id",
                       *[field(F.col("_values"), i + 1).alias(f"_raw_{c}") for i, c in enumerate(cols)],
                       *[parse_double(field(F.col("_values"), i + 1)).alias(c) for i, c in enumerate(cols)])
    rows = kept.orderBy("line_no").collect()
    if not rows:
        raise CenterFileError("no centre found")
    seen = set()
    out = []
    for order, row in enumerate(rows):
        for c in cols:
            if row[c] is None:
                raise CenterFileError(f"unparsable value {row['_raw_' + c]!r} on line {row['line_no']}")
        if row["cluster_id"] in seen:
            raise CenterFileError(f"repeated cluster id {row['cluster_id']!r}")
        seen.add(row["cluster_id"])
        out.append((row["cluster_id"], order, *[float(row[c]) for c in cols]))
    spark = lines.sparkSession
    schema = "cluster_id string, seed_order int, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(out, schema)


# --- reference SQL (DuckDB, line tables as views under their own names) ------

_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_INT = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"
_INT32 = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"
_DEC = ("CASE WHEN regexp_full_match({0}, '[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)"
        "([eE][+-]?[0-9]+)?[fFdD]?))') THEN TRY_CAST(regexp_replace({0}, '[fFdD]$', '') AS DOUBLE) END")

READ_ACTIVITY_STRICT_SQL = f"""
WITH l AS (SELECT file_name, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',') AS f
           FROM activity_clean_lines),
t AS (SELECT file_name, line_no, len(f) AS n, {_INT.format('f[1]')} AS action_id, {_INT.format('f[2]')} AS by_who,
             {_INT.format('f[3]')} AS what_page, f[4] AS action_type, {_INT.format('f[5]')} AS action_time FROM l)
SELECT file_name, line_no,
       CASE WHEN n >= 5 AND action_id IS NOT NULL AND by_who IS NOT NULL AND what_page IS NOT NULL
                 AND action_time IS NOT NULL THEN action_id ELSE error('malformed line') END AS action_id,
       by_who, what_page, action_type, action_time
FROM t"""

READ_ACTIVITY_LENIENT_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS body FROM activity_lines),
s AS (SELECT file_name, line_no, string_split(body, ',') AS f FROM l WHERE body <> '')
SELECT file_name, line_no, {_INT.format('f[1]')} AS action_id, {_INT.format('f[2]')} AS by_who,
       {_INT.format('f[3]')} AS what_page, nullif(f[4], '') AS action_type,
       {_INT.format('f[5]')} AS action_time
FROM s"""

READ_ACTIVITY_GUARDED_SQL = f"""
WITH l AS (SELECT file_name, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',') AS f
           FROM activity_lines),
t AS (SELECT file_name, line_no, len(f) AS n, {_TRIM.format('f[1]')} AS f1, {_TRIM.format('f[2]')} AS f2,
             {_TRIM.format('f[3]')} AS f3, {_TRIM.format('f[4]')} AS f4, {_TRIM.format('f[5]')} AS f5 FROM l),
p AS (SELECT file_name, line_no, n, f3, {_INT.format('f1')} AS action_id, {_INT.format('f2')} AS by_who,
             {_INT.format('f3')} AS what_page, f4 AS action_type, {_INT.format('f5')} AS action_time FROM t)
SELECT file_name, line_no, action_id, by_who, what_page, action_type, action_time FROM p
WHERE n = 5 AND f3 <> 'WhatPage' AND action_id IS NOT NULL AND by_who IS NOT NULL
  AND what_page IS NOT NULL AND action_time IS NOT NULL"""

ACTIVITY_QUARANTINE_SQL = f"""
WITH g AS ({READ_ACTIVITY_GUARDED_SQL})
SELECT a.file_name, a.line_no, g.line_no IS NOT NULL AS valid
FROM activity_lines a LEFT JOIN g ON a.file_name = g.file_name AND a.line_no = g.line_no"""

READ_PROFILES_GUARDED_SQL = f"""
WITH l AS (SELECT file_name, line_no,
                  string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',') AS f
           FROM profile_lines),
t AS (SELECT file_name, line_no, len(f) AS n, {_TRIM.format('f[1]')} AS f1, {_TRIM.format('f[2]')} AS f2,
             {_TRIM.format('f[3]')} AS f3, {_TRIM.format('f[4]')} AS f4, {_TRIM.format('f[5]')} AS f5 FROM l)
SELECT file_name, line_no, {_INT.format('f1')} AS id, f2 AS nickname, nullif(f3, '') AS job_title,
       {_INT32.format('f4')} AS region_code, f5 AS hobby
FROM t WHERE n >= 5 AND {_INT.format('f1')} IS NOT NULL"""

READ_PROFILES_LENIENT_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS body FROM profile_lines),
s AS (SELECT file_name, line_no, string_split(body, ',') AS f FROM l WHERE body <> '')
SELECT file_name, line_no, {_INT.format('f[1]')} AS id, nullif(f[2], '') AS nickname,
       nullif(f[3], '') AS job_title, {_INT32.format('f[4]')} AS region_code, nullif(f[5], '') AS hobby
FROM s"""

READ_POINTS_SQL = f"""
WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM point_lines),
t AS (SELECT file_name, line_no, len(f) AS n,
             {_DEC.format(_TRIM.format('f[1]'))} AS w, {_DEC.format(_TRIM.format('f[2]'))} AS x,
             {_DEC.format(_TRIM.format('f[3]'))} AS y, {_DEC.format(_TRIM.format('f[4]'))} AS z FROM s)
SELECT file_name, line_no, w, x, y, z FROM t
WHERE n >= 4 AND w IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL"""

HOBBY_USERS_FROM_EXPORT_SQL = f"""
WITH p AS ({READ_PROFILES_GUARDED_SQL})
SELECT nickname, job_title FROM p WHERE lower(hobby) = 'swimming'"""

TOP_PAGES_FROM_EXPORT_SQL = f"""
WITH g AS ({READ_ACTIVITY_GUARDED_SQL}),
acc AS (SELECT what_page AS page_id, count(*) AS accesses FROM g GROUP BY 1),
best AS (SELECT page_id, accesses, row_number() OVER (ORDER BY accesses DESC, page_id) AS rank
         FROM acc ORDER BY accesses DESC, page_id LIMIT 10)
SELECT CAST(b.rank AS INTEGER) AS rank, b.page_id,
       CASE WHEN p.id IS NULL THEN 'N/A' ELSE {_TRIM.format('p.nickname')} END AS nickname,
       CASE WHEN p.id IS NULL THEN 'N/A' ELSE {_TRIM.format('p.job_title')} END AS job_title,
       b.accesses
FROM best b LEFT JOIN profiles p ON p.id = b.page_id"""
