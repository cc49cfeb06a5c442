"""Column expressions for rendering and parsing record text.

Everything here builds ordinary Spark column expressions, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English month abbreviations and full names, January first.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
MONTH_NAMES = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY",
               "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]

# Named text presets (Spark datetime patterns) for dates and timestamps.
# copy: DD-MON-RR; export: DD-MON-RRRR HH.MI.SS[.FF] AM; warehouse: YYYY/MM/DD.
DATE_PRESETS = {
    "copy_date": "dd-MMM-yy",
    "copy_ts": "dd-MMM-yy hh.mm.ss.SSSSSS a",
    "export_date": "dd-MMM-yyyy hh.mm.ss a",
    "export_ts": "dd-MMM-yyyy hh.mm.ss.SSSSSS a",
    "wh_date": "yyyy/MM/dd",
    "wh_ts": "yyyy/MM/dd HH:mm:ss",
}


def format_datetime(col: Column | str, preset: str) -> Column:
    """Render a date or timestamp with a named preset; month names upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.date_format(c, DATE_PRESETS[preset]))


def _without_exponent(text: Column) -> Column:
    """``-1.25E-3`` as ``-0.00125``: the point moves within the number's own digits, so none is lost."""
    part = lambda k: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k)
    digits = F.regexp_replace(F.concat(part(2), part(3)), r"(?<=\d)0+$", "")
    point = part(4).try_cast("int") + 1
    moved = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.rpad(digits, 400, "0").substr(F.lit(1), point))
             .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.length(digits)))))
    return F.concat(part(1), moved)


def plain_number(col: Column, dtype: T.DataType) -> Column:
    """Render a number in plain notation (no exponent), decimals at their scale."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = col.cast("string")
        return F.when(F.instr(text, "E") > 0, _without_exponent(text)).otherwise(text)
    return col.cast("string")


def render_text(col: Column, dtype: T.DataType, *, date_preset: str = "export_date",
                ts_preset: str = "export_ts") -> Column:
    """Render one typed column as record text; NULL stays NULL."""
    if isinstance(dtype, T.StringType | T.CharType | T.VarcharType):
        return col
    if isinstance(dtype, T.DateType):
        return format_datetime(col, date_preset)
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return format_datetime(col, ts_preset)
    if isinstance(dtype, T.NumericType):
        return plain_number(col, dtype)
    if isinstance(dtype, T.BooleanType):
        return col.cast("string")
    raise TypeError(f"cannot render {dtype.simpleString()} as delimited text")


def encode_record(fields: Sequence[Column], separator: str) -> Column:
    """Join fields with a separator; a NULL field contributes an empty field.

    ``concat_ws`` skips NULLs, which would shift later fields, so every field is
    coalesced to the empty string first.
    """
    return F.concat_ws(separator, *[F.coalesce(f, F.lit("")) for f in fields])


def guard_fields(record: Column, fields: Sequence[tuple[str, Column]],
                 separator: str) -> Column:
    """Fail the job if any field holds the separator or a newline.

    The check is part of the same projection that builds the record, so the
    data is read once and a broken record is never written.
    """
    bad = None
    for _, f in fields:
        cond = (F.instr(f, separator) > 0) | (F.instr(f, "\n") > 0)
        bad = cond if bad is None else (bad | cond)
    if bad is None:
        return record
    names = F.concat_ws(",", *[F.when((F.instr(f, separator) > 0) | (F.instr(f, "\n") > 0),
                                      F.lit(n)) for n, f in fields])
    return F.when(F.coalesce(bad, F.lit(False)),
                  F.raise_error(F.concat(F.lit("value holds the separator or a newline in column "),
                                         names))).otherwise(record)


def blank_to_null(col: Column | str) -> Column:
    """Empty or all-space text becomes NULL; anything else is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(F.regexp_replace(c, "^ +$", "")) > 0, c)


def decode(col: Column | str, pairs: Sequence[tuple[object, object]], default: object) -> Column:
    """Map values by an ordered key-value list; a NULL key matches NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, value in pairs:
        cond = c.isNull() if key is None else (c == F.lit(key))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _month_number(token: Column, allow_full: Column) -> Column:
    up = F.upper(token)
    abbrev = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), up)
    full = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), up)
    return (F.when(abbrev > 0, abbrev)
            .when(allow_full & (full > 0), full))


def parse_date_text(col: Column | str, pivot: int = 50) -> Column:
    """Parse day-first and year-first date texts into a DATE.

    Accepted forms (month names in any case, day of one or two digits):
    DD-MON-YY, DD-MON-YYYY, DD-MONTH-YYYY, DD MON YYYY and YYYY/MM/DD.
    A two-digit year below ``pivot`` is in the 2000s, otherwise the 1900s.
    Text in no form, or naming a day that does not exist, gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    named = r"^(\d{1,2})([- ])([A-Za-z]+)([- ])(\d{2}|\d{4})$"
    day = F.regexp_extract(c, named, 1)
    sep1 = F.regexp_extract(c, named, 2)
    mon = F.regexp_extract(c, named, 3)
    sep2 = F.regexp_extract(c, named, 4)
    year = F.regexp_extract(c, named, 5)
    four = F.length(year) == 4
    dashed = (sep1 == "-") & (sep2 == "-")
    spaced = (sep1 == " ") & (sep2 == " ")
    month = F.when(dashed, _month_number(mon, four)).when(spaced & four, _month_number(mon, F.lit(False)))
    yy = year.cast("int")
    full_year = F.when(four, yy).when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    named_text = F.when(F.regexp_like(c, F.lit(named)) & month.isNotNull(),
                        F.format_string("%04d-%02d-%02d", full_year, month, day.cast("int")))
    iso = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    iso_text = F.when(F.regexp_like(c, F.lit(iso)),
                      F.format_string("%04d-%02d-%02d",
                                      F.regexp_extract(c, iso, 1).cast("int"),
                                      F.regexp_extract(c, iso, 2).cast("int"),
                                      F.regexp_extract(c, iso, 3).cast("int")))
    return F.try_to_date(F.coalesce(named_text, iso_text), "yyyy-MM-dd")


def parse_timestamp_text(col: Column | str) -> Column:
    """Parse ``YYYY/MM/DD HH24:MI:SS[.FFFFFF]`` into TIMESTAMP_NTZ; bad text is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$"
    day_ok = F.try_to_date(F.substring(c, 1, 10), "yyyy/MM/dd").isNotNull()
    part = [F.regexp_extract(c, pattern, i).cast("int") for i in (4, 5, 6)]
    time_ok = (part[0] < 24) & (part[1] < 60) & (part[2] < 60)
    # Parsed without a time zone, so no wall-clock time shifts around daylight-saving changes.
    return F.when(F.regexp_like(c, F.lit(pattern)) & day_ok & time_ok,
                  F.to_timestamp_ntz(c, F.lit("yyyy/MM/dd HH:mm:ss[.SSSSSS]")))


def parse_signed_integer(col: Column | str) -> Column:
    """A signed whole number as BIGINT; anything else (or overflow) gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.regexp_like(c, F.lit(r"^[+-]?\d+$")), c.try_cast("bigint"))
