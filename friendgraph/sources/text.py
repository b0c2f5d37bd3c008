"""Raw text lines in, typed rows out; typed rows in, result lines out.

Two inputs arrive as text lines with their position (``file_name``,
``line_no``):

* adjacency lines, ``id<TAB>friend,friend,...``;
* profile lines, ten comma-separated fields ending in a ``M/d/yyyy`` date.

Fields are counted the way ``String.split`` does on the JVM: split at every
separator, then drop empty fields at the end.  A line is kept only when the
field count is right and its ids are decimal integers; every other line is
either dropped or, through the ``rejected_*`` readers, quarantined with the
reason.  All parsing is built-in expressions; a guard such as ``get`` or
``try_cast`` makes each step safe on lines a filter will drop later, because
Catalyst may evaluate a projection before the filter that protects it.

Saved results are written as ``key<TAB>value`` lines in one of five layouts
and read back with :func:`read_results`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph import schemas
from friendgraph.functions.columns import is_decimal, pair_key_text, parse_decimal
from friendgraph.operators.ranking import positions_in_runs

ON_ERROR = ("raise", "drop")
LAYOUTS = ("pair_list", "pair_count", "pair_labels", "user_summary", "ranked_summary")
PROFILE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Checks of an adjacency list text (trailing commas removed): its characters,
# an entry that is empty after trimming, spaces inside an id, and an id long
# enough to overflow a bigint.
LIST_CHARS = r"^[0-9, ]*$"
EMPTY_ENTRY = r"(^|,) *(,|$)"
SPLIT_ID = r"[0-9] +[0-9]"
LONG_ID = r"[0-9]{19}"


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_id"),
                    F.col("value").alias("line")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(file_name, line_no, line)`` rows.

    ``line_no`` is the 1-based line number within its file, so the rows carry
    the same position information as a delivered line table.  The lines of a
    file split get consecutive ids as they are read; each split is offset by
    the line counts of the earlier splits of its file, so lines are numbered
    without being shuffled.
    """
    numbered = positions_in_runs(_raw_lines(spark, path), ["file_name", "_block"], ["_block"],
                                 within=["file_name"])
    return numbered.select("file_name", F.col("position").alias("line_no"), "line")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder written in order, with their 1-based ``position`` across its files.

    Part files are taken in the order of the number in their name
    (``part-00012-...``), which is the order of the partitions they were
    written from, then by name.
    """
    part_no = F.coalesce(F.regexp_extract(F.col("file_name"), r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    raw = _raw_lines(spark, path).withColumn("_part_no", part_no)
    numbered = positions_in_runs(raw, ["_part_no", "file_name", "_block"], ["_part_no", "file_name", "_block"])
    return numbered.select("line", "position")


def split_fields(line: Column, sep: str) -> Column:
    """Split at every ``sep`` (one character) and drop empty fields at the end."""
    return F.split(F.rtrim(line, F.lit(sep)), sep, -1)


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def valid_records(lines: DataFrame, sep: str, n_fields: int) -> DataFrame:
    """Lines with exactly ``n_fields`` fields: ``file_name, line_no, fields``.

    Fields are verbatim and unchecked; other lines are dropped without error.
    """
    fields = split_fields(F.col("line"), sep)
    return (lines.select("file_name", "line_no", fields.alias("fields"))
            .where(F.size("fields") == n_fields))


def valid_adjacency_records(lines: DataFrame) -> DataFrame:
    return valid_records(lines, "\t", 2)


def valid_profile_records(lines: DataFrame) -> DataFrame:
    return valid_records(lines, ",", 10)


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


# ---------------------------------------------------------------- adjacency

def _adjacency_parts(lines: DataFrame) -> DataFrame:
    """Each line with its ``reason`` (null when kept), ``user_id`` and ``friends``.

    A line is split once into its user text and its list text, and the list
    is checked with a few linear scans of the text rather than per entry, so
    a hub's line of many thousand ids stays cheap even where the optimizer
    repeats the checks in a filter.
    """
    fields = F.col("_fields")
    list_text = F.col("_list")
    # The cast trims the spaces the format allows around each id.
    friends = F.when(list_text == "", F.array().cast("array<bigint>")).otherwise(
        F.split(list_text, ",", -1).try_cast("array<bigint>"))
    well_formed = (list_text == "") | (list_text.rlike(LIST_CHARS) & ~list_text.rlike(EMPTY_ENTRY)
                                       & ~list_text.rlike(SPLIT_ID))
    # Only an id of 19 or more digits can overflow a bigint; sort_array puts a failed cast's null first.
    fits = F.when(list_text.rlike(LONG_ID), F.get(F.sort_array(F.col("friends")), 0).isNotNull()).otherwise(True)
    reason = (F.when(_is_blank(F.col("line")), F.lit("blank"))
              .when(F.size(fields) != 2, F.lit("fields"))
              .when(~(is_decimal(F.col("_user_text")) & well_formed & fits), F.lit("id")))
    return (lines
            .withColumn("_fields", split_fields(F.col("line"), "\t"))
            .withColumn("_user_text", F.trim(F.get(fields, 0)))
            .withColumn("_list", F.rtrim(F.coalesce(F.get(fields, 1), F.lit("")), F.lit(",")))
            .withColumn("friends", friends)
            .withColumn("reason", reason)
            .withColumn("user_id", parse_decimal(F.col("_user_text"))))


def _guard(parts: DataFrame, on_error: str, what: str) -> DataFrame:
    """Keep lines without a reason; in raise mode an ``id`` reason fails the read."""
    _check_on_error(on_error)
    keep = F.col("reason").isNull()
    if on_error == "raise":
        failure = F.raise_error(F.concat(F.lit(f"non-numeric id in {what} line "), F.col("file_name"),
                                         F.lit(":"), F.col("line_no").cast("string")))
        keep = F.when(F.col("reason") == "id", failure.cast("boolean")).otherwise(keep)
    return parts.where(keep)


def adjacency_line_lists(lines: DataFrame, on_error: str = "raise") -> DataFrame:
    """Kept adjacency lines as ``(file_name, line_no, user_id, friends)``, one row per line."""
    return _guard(_adjacency_parts(lines), on_error, "adjacency").select(
        "file_name", "line_no", "user_id", "friends")


def adjacency_edges(lines: DataFrame, on_error: str = "raise") -> DataFrame:
    """Distinct edges of the kept adjacency lines, self-listings dropped.

    Lines are unnested straight into edges, so a hub's list split over many
    lines never has to meet in one row.  The outer explode spares the filter
    an emptiness test that would parse each list a second time; the null row
    of an empty list fails the self-listing test.
    """
    return (adjacency_line_lists(lines, on_error)
            .select("user_id", F.explode_outer("friends").alias("friend_id"))
            .where(F.col("friend_id") != F.col("user_id"))
            .distinct())


def read_adjacency(lines: DataFrame, on_error: str = "raise") -> DataFrame:
    """Adjacency table of raw lines: one row per user id with a kept line.

    Lines of one user (repeats, lists split over several lines or files)
    merge into one ascending set without the user's own id; a user whose kept
    lines list nobody else has an empty set.  With ``on_error="raise"`` a
    two-field line with a non-numeric id fails the read; lines with the wrong
    field count are dropped in both modes.
    """
    return (adjacency_line_lists(lines, on_error)
            .select("user_id", F.explode_outer("friends").alias("friend_id"))
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_set(
                F.when(F.col("friend_id") != F.col("user_id"), F.col("friend_id")))).alias("friends")))


def rejected_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Adjacency lines that :func:`read_adjacency` drops, with the first reason that applies.

    ``blank`` (empty after trimming), ``fields`` (not two tab-separated
    fields) or ``id`` (the user id or an entry is not a decimal integer).
    """
    return (_adjacency_parts(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


# ----------------------------------------------------------------- profiles

def _profile_parts(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("line"), ",")
    user_text = F.trim(F.get(F.col("_fields"), 0))
    birth_text = F.get(F.col("_fields"), 9)
    birth_date = F.when(birth_text.rlike(PROFILE_DATE_PATTERN), F.try_to_date(birth_text, "M/d/yyyy"))
    reason = (F.when(_is_blank(F.col("line")), F.lit("blank"))
              .when(F.size(F.col("_fields")) != 10, F.lit("fields"))
              .when(~is_decimal(user_text), F.lit("id")))
    named = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(schemas.PROFILE_FIELDS[1:-1], 1)]
    return (lines
            .withColumn("_fields", fields)
            .withColumn("reason", reason)
            .select("file_name", "line_no", "line", "reason",
                    parse_decimal(user_text).alias("user_id"), *named, birth_date.alias("birth_date")))


def read_profiles(lines: DataFrame, on_error: str = "raise") -> DataFrame:
    """Typed profile rows, one per kept line, with the line's position.

    A line is kept when it has exactly ten fields and its first field,
    trimmed, is a decimal integer.  Other fields are verbatim; the birth date
    is null unless the tenth field is a real ``month/day/year`` date with a
    four-digit year.  Repeated ids and lines all stay.  With
    ``on_error="raise"`` a ten-field line with a non-numeric id fails.
    """
    return _guard(_profile_parts(lines), on_error, "profile").select(
        "file_name", "line_no", *schemas.PROFILE_FIELDS)


def rejected_profile_lines(lines: DataFrame) -> DataFrame:
    """Profile lines that :func:`read_profiles` drops, with the first reason that applies.

    ``blank``, ``fields`` (not ten comma-separated fields, as for an empty
    birth date or a comma inside an address) or ``id``.  Lines kept with a
    null birth date are not rejected.
    """
    return (_profile_parts(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


# ---------------------------------------------------------- saved results

def _saved_parts(saved: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", 2)
    key = F.get(parts, 0)
    value = F.get(parts, 1)
    pair = F.split(key, ",", -1)
    pair_ok = (F.size(pair) == 2) & is_decimal(F.get(pair, 0)) & is_decimal(F.get(pair, 1))
    ids = F.when(value == "", F.array().cast("array<string>")).otherwise(F.split(value, ",", -1))
    ids_ok = F.forall(ids, lambda e: is_decimal(e))
    summary = F.split(value, ",", -1)
    age_text = F.get(summary, 4)
    age_ok = age_text.rlike(r"^-?[0-9]+(\.0)?$")
    age = F.regexp_extract(age_text, r"^(-?[0-9]+)", 1).try_cast("int")
    layout = F.col("layout")
    is_pair_list = (layout == "pair_list") & pair_ok & ids_ok
    is_pair_count = (layout == "pair_count") & pair_ok & is_decimal(value)
    is_summary = (layout == "user_summary") & is_decimal(key) & (F.size(summary) == 5) & age_ok & age.isNotNull()
    kept = F.size(parts) == 2
    pair_layout = is_pair_list | is_pair_count
    return (saved
            .where(kept & (is_pair_list | is_pair_count | is_summary))
            .select(
                "layout", "line",
                F.when(pair_layout, parse_decimal(F.get(pair, 0))).alias("user_a"),
                F.when(pair_layout, parse_decimal(F.get(pair, 1))).alias("user_b"),
                F.when(is_pair_list, F.transform(ids, lambda e: parse_decimal(e))).alias("mutual_friends"),
                F.when(is_pair_count, parse_decimal(value)).alias("mutual_count"),
                F.when(is_summary, parse_decimal(key)).alias("user_id"),
                F.when(is_summary, F.get(summary, 0)).alias("first_name"),
                F.when(is_summary, F.get(summary, 1)).alias("address"),
                F.when(is_summary, F.get(summary, 2)).alias("city"),
                F.when(is_summary, F.get(summary, 3)).alias("state"),
                F.when(is_summary, age).alias("min_friend_age")))


def read_saved_lines(saved: DataFrame) -> DataFrame:
    """As :func:`read_results`, keeping the saved ``line`` for tie-breaks."""
    return _saved_parts(saved)


def read_results(saved: DataFrame) -> DataFrame:
    """Typed rows of saved ``(layout, line)`` result lines.

    A line is split at its first tab; lines without one, or whose ids or
    numbers do not parse, are dropped.  ``pair_list`` and ``pair_count`` keys
    give ``user_a, user_b``; ``pair_list`` values give ``mutual_friends`` in
    written order and ``pair_count`` values ``mutual_count``; ``user_summary``
    lines give ``user_id`` and five contact fields, the age written like
    ``88.0``.  Columns a layout does not use are null; repeats all stay.
    """
    return _saved_parts(saved).select(*schemas.RESULTS.fieldNames())


def read_saved_text(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Typed rows of a folder written by :func:`write_results` in ``layout``."""
    lines = spark.read.text(path).select(F.lit(layout).alias("layout"), F.col("value").alias("line"))
    return read_results(lines)


# ----------------------------------------------------------------- writers

def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _summary_value() -> Column:
    value = F.concat_ws(",", _text("first_name"), _text("address"), _text("city"), _text("state"),
                        F.concat(_text("min_friend_age"), F.lit(".0")))
    return F.when(F.col("min_friend_age").isNull(), F.lit("")).otherwise(value)


def format_line(layout: str) -> Column:
    """The text line of a row in ``layout``.

    ``pair_list``: ``a,b<TAB>id,id`` (nothing after the tab when empty);
    ``pair_count``: ``a,b<TAB>n``; ``pair_labels``: ``a,b<TAB>[label,label]``;
    ``user_summary``: ``id<TAB>name,address,city,state,age.0`` (nothing after the tab without an age);
    ``ranked_summary``: as ``user_summary`` without the id.
    """
    key = pair_key_text(F.col("user_a"), F.col("user_b"))
    if layout == "pair_list":
        value = F.array_join(F.transform("mutual_friends", lambda e: e.cast("string")), ",")
        return F.concat(key, F.lit("\t"), value)
    if layout == "pair_count":
        return F.concat(key, F.lit("\t"), F.col("mutual_count").cast("string"))
    if layout == "pair_labels":
        return F.concat(key, F.lit("\t["), F.array_join("labels", ","), F.lit("]"))
    if layout == "user_summary":
        return F.concat(F.col("user_id").cast("string"), F.lit("\t"), _summary_value())
    if layout == "ranked_summary":
        return F.concat(F.lit("\t"), _summary_value())
    raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def adjacency_text(adjacency: DataFrame) -> DataFrame:
    """Adjacency rows as lines ``user_id<TAB>friend,friend,...``."""
    friends = F.array_join(F.col("friends").cast("array<string>"), ",")
    return adjacency.select(F.concat(F.col("user_id").cast("string"), F.lit("\t"), friends).alias("line"))


def profile_text(people: DataFrame) -> DataFrame:
    """Profiles as lines of ten comma-separated fields, nulls empty.

    The format has no quoting, so commas and line breaks inside a field become spaces.
    """
    fields = [F.translate(_text(c), ",\n\r", "   ") for c in schemas.PROFILE_FIELDS[:-1]]
    born = F.coalesce(F.date_format("birth_date", "M/d/yyyy"), F.lit(""))
    return people.select(F.concat_ws(",", *fields, born).alias("line"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column table of text as lines into the new folder ``path``; an existing one is refused."""
    lines.write.mode("errorifexists").text(path)
    return path


def write_results(df: DataFrame, path: str, layout: str, single_file: bool = False) -> str:
    """Write ``df`` as ``layout`` lines into the new folder ``path``.

    Nothing but the lines is written: no header, quoting or padding.  An
    existing folder is refused.  ``single_file`` is for short, ordered
    outputs such as a top ten; the row order of ``df`` is kept within files.
    """
    lines = df.select(format_line(layout).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    return write_lines(lines, path)
