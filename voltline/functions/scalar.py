"""Scalar Column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltline.schema import COUNTRY_DISPLAY_NAMES, FUEL_CATEGORIES, UPPER_CASE_COUNTRIES

_LETTER = r"\p{L}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c) -> Column:
    """Missing results are reported as 0."""
    return F.coalesce(_col(c), F.lit(0.0))


def pct_share(part, whole) -> Column:
    """``(part / whole) * 100``; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100.0)


def pct_change(cur, prev) -> Column:
    """``((cur - prev) / prev) * 100``; NULL when ``prev`` is 0 or NULL."""
    return F.try_divide(_col(cur) - _col(prev), _col(prev)) * F.lit(100.0)


def round_half_away(c, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Works on the double's binary value (``floor(|x| * 10^d + 0.5) / 10^d``)
    rather than on its decimal rendering, so the result does not depend on
    how the double happens to print.
    """
    x = _col(c)
    scale = F.lit(float(10 ** digits))
    return F.signum(x) * (F.floor(F.abs(x) * scale + F.lit(0.5)) / scale)


def month_name_date(year, month_name) -> Column:
    """First day of the month from a year and a full English month name."""
    text = F.concat_ws("-", F.trim(_col(year)), F.trim(_col(month_name)), F.lit("01"))
    return F.to_date(text, "yyyy-MMMM-dd")


def period_date(path) -> Column:
    """First day of the ``YYYY-MM`` period named in a landed file's path,
    either as the file name's prefix (``.../2024-02_1.xlsx``) or as its
    folder (``.../2024-02/fetch-1.csv``)."""
    ym = F.regexp_extract(_col(path), r"/(\d{4}-\d{2})(_[^/]*|/[^/]*)$", 1)
    return F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")


def plain_path(c) -> Column:
    """A path or file name from ``_metadata``, which Spark writes as a URL, as it is stored."""
    return F.try_url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def month_label(as_of, months_back) -> Column:
    """``as_of``'s month minus ``months_back + 1`` months, as e.g. ``Mar 2024``."""
    start = F.trunc(_col(as_of).cast("date"), "month")
    return F.date_format(F.add_months(start, -(_col(months_back) + F.lit(1))), "MMM yyyy")


def parse_count(c) -> Column:
    """A count cell: ``-`` means 0, empty means NULL, otherwise the number."""
    x = _col(c)
    return (F.when(x == "-", F.lit(0.0))
            .when(x == "", F.lit(None).cast("double"))
            .otherwise(x.try_cast("double")))


def map_fuel(c, mapping: dict) -> Column:
    """Source fuel label to category; labels not in ``mapping`` give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def fuel_category(c) -> Column:
    """The common fuel category of a source label, compared without regard to
    letter case and surrounding spaces; NULL for labels without one."""
    return map_fuel(F.lower(F.trim(_col(c))), {
        label.lower(): category for category, labels in FUEL_CATEGORIES.items() for label in labels})


def title_case(c) -> Column:
    """Title case: the first letter of each run of letters upper case, the
    other letters lower case, other characters unchanged ("south-africa"
    gives "South-Africa", unlike ``initcap``)."""
    chars = F.split(_col(c), "")

    def one(ch, i):
        starts_run = ch.rlike(_LETTER) & (
            (i == 0) | ~F.element_at(chars, i).rlike(_LETTER))
        return F.when(starts_run, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(_col(c) == "", _col(c)).otherwise(
        F.array_join(F.transform(chars, one), ""))


def country_label(c) -> Column:
    """Display label of a country key: fixed names for short keys, upper
    case for ``us``/``uk``, title case otherwise."""
    key = _col(c)
    expr = None
    for short, name in COUNTRY_DISPLAY_NAMES.items():
        expr = (F.when(key == short, F.lit(name)) if expr is None
                else expr.when(key == short, F.lit(name)))
    expr = expr.when(key.isin(*UPPER_CASE_COUNTRIES), F.upper(_col(c)))
    return expr.otherwise(title_case(c))
