"""Parsing raw photo metadata lines: ``photo_id TAB owner TAB tags TAB date_taken TAB
place_id TAB accuracy``, without a header.

A line is stripped of white space at both ends before it is cut at tabs, so an empty
first or last field disappears and the line no longer has six fields. Only lines with
exactly six fields and a non-empty owner are photo records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import split_words, ustrip

N_PHOTO_FIELDS = 6


def photo_fields(lines: DataFrame) -> DataFrame:
    """line_id, the stripped line's fields, their number, and the stripped owner."""
    fields = F.split(ustrip("line"), "\t", -1)
    return (lines.select("line_id", "line", fields.alias("fields"))
            .select("line_id", "line", "fields",
                    F.size("fields").alias("n_fields"),
                    ustrip(F.get(F.col("fields"), 1)).alias("owner")))


def _is_valid() -> Column:
    return (F.col("n_fields") == N_PHOTO_FIELDS) & (F.col("owner") != F.lit(""))


def valid_photo_lines(lines: DataFrame) -> DataFrame:
    """line_id, owner and tags (array<string>) of every usable photo line."""
    return (photo_fields(lines).where(_is_valid())
            .select("line_id", "owner", split_words(F.get(F.col("fields"), 2)).alias("tags")))


def malformed_photo_lines(lines: DataFrame) -> DataFrame:
    """Lines the tag job drops: line_id, raw line, n_fields and the reason
    ('fields' when there are not six, else 'owner' when the owner is empty)."""
    parsed = photo_fields(lines).where(~_is_valid())
    return parsed.select(
        "line_id", "line", "n_fields",
        F.when(F.col("n_fields") != N_PHOTO_FIELDS, F.lit("fields"))
        .otherwise(F.lit("owner")).alias("reason"))


def read_photos(lines: DataFrame) -> DataFrame:
    """Typed photo records of every six-field line; a bad value becomes null and never
    drops the line."""
    f = photo_fields(lines).where(F.col("n_fields") == N_PHOTO_FIELDS)

    def field(i: int) -> Column:
        return F.get(F.col("fields"), i)

    photo_id = F.when(field(0).rlike(r"^[0-9]+\z"), field(0).try_cast("bigint"))
    date_text = field(3)
    date_parts = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

    def part(i: int) -> Column:
        return F.regexp_extract(date_text, date_parts, i).try_cast("int")

    date_taken = F.when(
        date_text.rlike(date_parts) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))
    accuracy = F.when(field(5).rlike(r"^[+-]?[0-9]+\z"), field(5).try_cast("int"))
    return f.select(
        "line_id",
        photo_id.alias("photo_id"),
        F.col("owner"),
        split_words(field(2)).alias("tags"),
        date_taken.alias("date_taken"),
        F.nullif(field(4), F.lit("")).alias("place_id"),
        accuracy.alias("accuracy"),
    )
