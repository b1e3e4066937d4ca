"""Lenient parsing of raw position text.

Raw feeds carry ids with spaces or a trailing ``.0``, decimal commas, ``n/a``, ``NaN`` and
several time spellings. These expressions turn bad text into NULL instead of failing the job,
and accept only the spellings listed here, so the result does not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), as a regex character class and as a list.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
WHITE_SPACE_CHARS = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# Accepted report-time spellings, tried in this order: pattern for Spark, full-match regex.
TIME_FORMATS = (
    ("dd/MM/yyyy HH:mm:ss", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy/MM/dd HH:mm:ss", r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
)

_NUMBER = (r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
           r"|(?i:nan|infinity))$")
_ID = r"^[0-9]+(\.[0-9]+)?$"
# Most values are plain numbers without space around them, which need no trimming and only one match.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_ID = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def lenient_id(c) -> Column:
    """Vessel id text to bigint: digits, optionally '.' and digits; anything else is NULL.

    The fraction is dropped (``'219000010.0'`` gives 219000010) and values beyond the bigint
    range give NULL.
    """
    t = strip_space(c)
    return (F.when(_col(c).rlike(_PLAIN_ID), _col(c).try_cast("bigint"))
             .when(t.rlike(_ID), F.substring_index(t, ".", 1).try_cast("bigint")))


def lenient_double(c) -> Column:
    """Decimal text to double with '.' as the decimal point; ``NaN`` and ``Infinity`` with an
    optional sign in any case; anything else (``'55,2'``, ``''``, ``'n/a'``, ``'inf'``) is NULL.

    One full-match regex decides; the cast then reads the accepted text (a sign before NaN is
    dropped, since NaN has none).
    """
    t = strip_space(c)
    signed_nan = F.lower(t).isin("+nan", "-nan")
    return (F.when(_col(c).rlike(_PLAIN_NUMBER), _col(c).try_cast("double"))
             .when(signed_nan, F.lit(float("nan")))
             .when(t.rlike(_NUMBER), t.try_cast("double")))


def lenient_whole(c) -> Column:
    """Whole-number text (optional sign) to bigint, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


_ANY_TIME = r"^([0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def report_time(c) -> Column:
    """Parse report-time text as UTC, trying each of ``TIME_FORMATS`` in order.

    A format applies only when it matches the whole text (two-digit fields, no surrounding
    space) and names a real calendar instant; otherwise the result is NULL. One regex checks
    the shape and the separators pick the format, so only one parse runs per line. The
    explicit ``+0000`` offset makes the result independent of the session time zone.
    """
    t = _col(c)
    z = F.concat(t, F.lit(" +0000"))

    def parse(fmt: str) -> Column:
        return F.try_to_timestamp(z, F.lit(fmt + " Z"))

    (f1, r1), (f2, r2), (f3, r3) = TIME_FORMATS
    return (F.when(~t.rlike(_ANY_TIME), F.lit(None).cast("timestamp"))
             .when(F.substring(t, 3, 1) == "/", parse(f1))
             .when(t.rlike(r2), parse(f2))
             .when(t.rlike(r3), parse(f3)))
