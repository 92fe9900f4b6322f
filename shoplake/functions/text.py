"""Column functions for text: trimming, searching, slugs and field checks.

All of them are built from Spark's built-in expressions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers and JSON clients see it: ASCII white space, every
# Unicode space separator and the byte-order mark.  Java's \s alone misses the
# no-break space.
WS = r"[\s\p{Z}\x{FEFF}]"


def strip(col: Column) -> Column:
    """Trim white space, Unicode spaces included, from both ends."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the value is null or empty after trimming."""
    return F.coalesce(F.length(strip(col)) == 0, F.lit(True))


def contains_ci(cols: list[Column] | Column, text: str) -> Column:
    """Case-insensitive substring test over one or more columns, as a SQL
    ``LIKE '%text%'``: ``%`` and ``_`` inside ``text`` act as wildcards, a backslash
    stands for itself.  A null column never matches."""
    if isinstance(cols, Column):
        cols = [cols]
    escaped = text.replace("\\", "\\\\")
    pattern = f"%{escaped}%"
    cond = None
    for c in cols:
        term = F.coalesce(c.ilike(pattern), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


# Characters folded to a plain letter or a hyphen before a slug is built; each
# character of SLUG_FOLD_FROM becomes the one at the same position of
# SLUG_FOLD_TO.
SLUG_FOLD_FROM = "àáâäæãåāăąçćčđďèéêëēėęěğǵḧîïíīįìłḿñńǹňôöòóœøōõőṕŕřßśšşșťțûüùúūǘůűųẃẍÿýžźż·/_,:;"
SLUG_FOLD_TO = "aaaaaaaaaacccddeeeeeeeegghiiiiiilmnnnnoooooooooprrsssssttuuuuuuuuuwxyyzzz------"


def slugify(col: Column) -> Column:
    """URL slug of a name: lower-case, white-space runs to '-', fold accented
    letters, '&' to '-and-', drop everything but ASCII word characters and '-',
    collapse '-' runs and strip '-' from both ends.  The result may be empty."""
    s = F.lower(col)
    s = F.regexp_replace(s, f"{WS}+", "-")
    s = F.translate(s, SLUG_FOLD_FROM, SLUG_FOLD_TO)
    s = F.regexp_replace(s, "&", "-and-")
    s = F.regexp_replace(s, "[^A-Za-z0-9_-]", "")
    s = F.regexp_replace(s, "-+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")


# Mail providers whose addresses ignore some spelling variants.  Dots and the
# '+tag' are dropped for the first group (which also shares one domain), only
# the '+tag' for the second, and the last '-tag' for the third.
DOT_AND_PLUS_DOMAINS = ("gmail.com", "googlemail.com")
PLUS_DOMAINS = ("outlook.com", "hotmail.com", "live.com", "icloud.com", "me.com")
HYPHEN_DOMAINS = ("yahoo.com", "ymail.com")


def normalize_email(col: Column) -> Column:
    """Canonical form of an address: trimmed and lower-cased, then provider
    rules applied to the local part."""
    e = F.lower(strip(col))
    has_at = e.contains("@")
    local = F.regexp_replace(e, "@[^@]*$", "")
    domain = F.substring_index(e, "@", -1)
    before_plus = F.substring_index(local, "+", 1)
    canon = (
        F.when(domain.isin(*DOT_AND_PLUS_DOMAINS),
               F.concat(F.regexp_replace(before_plus, r"\.", ""), F.lit("@gmail.com")))
        .when(domain.isin(*PLUS_DOMAINS), F.concat(before_plus, F.lit("@"), domain))
        .when(domain.isin(*HYPHEN_DOMAINS),
              F.concat(F.regexp_replace(local, "-[^-]*$", ""), F.lit("@"), domain))
        .otherwise(e)
    )
    return F.when(has_at, canon).otherwise(e)


def valid_email(col: Column) -> Column:
    """One '@', a non-empty local part, a domain with a dot, no white space."""
    return F.coalesce(col.rlike(r"^[^@\s\p{Z}]+@[^@\s\p{Z}]*\.[^@\s\p{Z}]*$"), F.lit(False))


def loose_email(col: Column) -> Column:
    """The newsletter's loose test: somewhere non-space, '@', non-space, '.',
    non-space."""
    non_space = r"[^\s\p{Z}\x{FEFF}]"
    return F.coalesce(col.rlike(f"{non_space}+@{non_space}+\\.{non_space}+"), F.lit(False))


def valid_phone(col: Column) -> Column:
    """An optional '+' then digits, spaces, hyphens and parentheses holding 10
    to 15 digits."""
    digits = F.length(F.regexp_replace(col, "[^0-9]", ""))
    return F.coalesce(col.rlike(r"^\+?[0-9 ()-]+$") & digits.between(10, 15), F.lit(False))


def valid_url(col: Column) -> Column:
    """http:// or https:// followed by a host name, then an optional port and
    path."""
    return F.coalesce(
        col.rlike(r"^https?://[A-Za-z0-9]([A-Za-z0-9.-]*[A-Za-z0-9])?(:[0-9]+)?([/?#]\S*)?$"),
        F.lit(False),
    )


def valid_iso_date(col: Column) -> Column:
    """A real calendar date written yyyy-MM-dd."""
    return F.coalesce(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(col, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
