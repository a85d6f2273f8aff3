"""Column expressions behind the shop's rules.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading integer as a browser's parseInt reads it: optional ASCII blanks, an
# optional sign, then ASCII digits. Full-width digits are not digits.
LEADING_INT_PATTERN = r"^[ \t\n\r\f\x0B]*([+-]?[0-9]+)"

# The HTML standard's "valid e-mail address" pattern (the browser's check of an
# <input type="email">), matched against the whole value.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z"
)

IN_STOCK, LOW_STOCK, OUT_OF_STOCK = "In Stock", "Low Stock", "Out of Stock"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """Missing or empty text, as a form check sees it; ``' '`` and ``'0'`` are filled."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character beyond the basic plane counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def password_hash(c) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes (the shop's stored hash format)."""
    return F.sha1(F.encode(_col(c), "UTF-8"))


def parse_int(c) -> Column:
    """The leading integer of a text, NULL when there is none or it exceeds 64 bits."""
    digits = F.regexp_extract(_col(c), LEADING_INT_PATTERN, 1)
    return digits.try_cast("bigint")


def cart_quantity(c) -> Column:
    """Ordered quantity: the leading integer, with zero or unreadable giving 1."""
    return F.coalesce(F.nullif(parse_int(c), F.lit(0).cast("bigint")),
                      F.lit(1).cast("bigint"))


def line_total(price, quantity) -> Column:
    """Exact price x quantity, a NULL price counting 0, as DECIMAL(38,2)."""
    value = F.coalesce(_col(price), F.lit(0).cast("decimal(12,2)")) * _col(quantity)
    return value.cast("decimal(38,2)")


def stock_status(quantity) -> Column:
    """Above 10 in stock, 1 to 10 low, anything else (0, negative, NULL) out."""
    q = _col(quantity)
    return (F.when(q > 10, F.lit(IN_STOCK))
            .when(q > 0, F.lit(LOW_STOCK))
            .otherwise(F.lit(OUT_OF_STOCK)))


def money_label(c) -> Column:
    """'$' and exactly two decimals, no thousands separator; NULL stays NULL."""
    return F.concat(F.lit("$"), _col(c).cast("decimal(38,2)").cast("string"))


def image_path(c) -> Column:
    """Public URL path of a product picture; NULL when there is no image."""
    return F.concat(F.lit("/images/"), _col(c))


def resolve_image(uploaded, current) -> Column:
    """The uploaded file name, else the name the form carried, else NULL."""
    return F.coalesce(_col(uploaded), _col(current))


def name_matches(name, term: str | None) -> Column:
    """Case-insensitive literal substring test; an empty term matches everything."""
    if term is None or term == "":
        return F.lit(True)
    return F.coalesce(F.lower(_col(name)).contains(F.lit(term.lower())), F.lit(False))


def text_key(c) -> Column:
    """Grouping key that ignores case but keeps blanks and accents."""
    return F.lower(_col(c))


def same_text_ignoring_case(a, b) -> Column:
    return F.lower(_col(a)) == F.lower(_col(b))


def is_email(c) -> Column:
    """Whether the whole value is a valid e-mail address by the HTML standard."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def parse_price(c) -> Column:
    """Price text to DECIMAL(12,2); unreadable text gives NULL."""
    return _col(c).try_cast("decimal(12,2)")


def landing_page(role) -> Column:
    """Where a login lands: exactly 'user' shops, every other role goes to stock."""
    return F.when(_col(role) == F.lit("user"), F.lit("/shopping")).otherwise(F.lit("/inventory"))


def utc_date(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
