"""Salary text -> monthly (min, max, avg) in thousands.

Rules, in order: empty -> unknown; ASCII spaces removed; '面议' (negotiable)
-> unknown; text after the first '·' dropped (bonus months such as
'·14薪'); a '年' (per year) divides by 12; a '万' (ten thousand) multiplies by
10; numbers are decimal numerals (full-width digits count); the first number is
the minimum, the second (or the first again) the maximum; the average uses the
unrounded bounds; all three round half-even to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from jobforge.functions.memo import reuse

# Full-width digits and their ASCII counterparts.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

NUMBER_PATTERN = r"(?U)\d+(?:\.\d+)?"
WIDE = T.DecimalType(38, 10)


# Stands for numerals too long for the wide decimal; no money column can hold it either.
TOO_LARGE = 10 ** 18


def _num(text: Column) -> Column:
    number = F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS).try_cast(WIDE)
    return F.when(text.isNotNull(), F.coalesce(number, F.lit(TOO_LARGE).cast(WIDE)))


@reuse
def parse_salary_exact(salary: Column) -> Column:
    """struct<min, max, avg> as decimal(38, 2), null fields when unknown."""
    s = F.regexp_replace(salary, " ", "")
    s = F.substring_index(s, "·", 1)
    nums = F.regexp_extract_all(s, F.lit(NUMBER_PATTERN), 0)
    lo = _num(F.get(nums, 0))
    hi = F.coalesce(_num(F.get(nums, 1)), lo)
    scale = F.when(s.contains("万"), F.lit(10)).otherwise(F.lit(1)).cast(WIDE)
    lo_m = lo * scale
    hi_m = hi * scale
    yearly = s.contains("年")
    lo_m = F.when(yearly, lo_m / 12).otherwise(lo_m)
    hi_m = F.when(yearly, hi_m / 12).otherwise(hi_m)
    avg = (lo_m + hi_m) / 2
    unknown = salary.isNull() | (salary == "") | F.regexp_replace(salary, " ", "").contains("面议")
    out = T.DecimalType(38, 2)
    return F.when(~unknown & lo.isNotNull(), F.struct(
        F.bround(lo_m, 2).cast(out).alias("min"),
        F.bround(hi_m, 2).cast(out).alias("max"),
        F.bround(avg, 2).cast(out).alias("avg"),
    ))


def fits_money(value: Column) -> Column:
    """Whether a decimal(10,2) column can hold the value (true for null)."""
    return value.isNull() | value.try_cast(T.DecimalType(10, 2)).isNotNull()


def to_money(value: Column) -> Column:
    """decimal(10,2) column value; unknown (null or not representable) -> 0."""
    return F.coalesce(value.try_cast(T.DecimalType(10, 2)), F.lit(0).cast(T.DecimalType(10, 2)))


def parse_salary(salary: Column) -> Column:
    """struct<min, max, avg> as decimal(10,2) with nulls for unknown values."""
    p = parse_salary_exact(salary)
    money = T.DecimalType(10, 2)
    return F.struct(p["min"].try_cast(money).alias("min"), p["max"].try_cast(money).alias("max"),
                    p["avg"].try_cast(money).alias("avg"))
