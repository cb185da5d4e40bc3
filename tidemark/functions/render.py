"""Render rows as text: shortest round-trip decimals and ISO-8601 UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_utc(ts: Column) -> Column:
    """``ts`` as yyyy-MM-ddTHH:mm:ss.ffffffZ (session time zone must be UTC)."""
    return F.date_format(ts, ISO_MICROS)


def double_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form.

    Spark's cast yields at least one digit after the point ('50.62', '22.0',
    'NaN'); its exponent form ('1.0E-4', '1.2345678925E8') is rewritten
    positionally, on the JVM.  Up to 15 digits are the shortest there are, save
    for the tiniest numbers.  Of longer texts some Java versions write more than
    it takes (2.0E23 as 1.9999999999999998E23), so fewer digits are tried first.
    """
    s = x.cast("string")
    tried = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda n: F.call_function("format_string", F.concat(F.lit("%."), n, F.lit("E")), x))
    shorter = F.get(F.filter(tried, lambda t: t.cast("double") == x), F.lit(0))
    doubtful = (F.length(F.regexp_replace(F.substring_index(s, "E", 1), "[^0-9]", "")) > 15) | ((F.abs(x) < 2.3e-308) & (x != 0))
    s = F.when(doubtful, F.coalesce(shorter, s)).otherwise(s)
    mantissa = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mantissa, "^-", ""), r"\.", "")
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    int_len = exp + 1
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(F.rpad(digits, int_len, "0"), F.lit(".0"))
    split = F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + 1))
    positional = F.when(exp < 0, below_one).when(F.length(digits) <= int_len, whole).otherwise(split)
    return F.when(s.contains("E"), F.concat(sign, positional)).otherwise(s)


def trade_line(symbol: Column, price: Column, amount: Column, ts: Column) -> Column:
    """'SYM [price=P, amount=A, timestamp=T]', one log line per trade."""
    return F.concat(
        symbol,
        F.lit(" [price="),
        double_text(price),
        F.lit(", amount="),
        double_text(amount),
        F.lit(", timestamp="),
        iso_utc(ts),
        F.lit("]"),
    )
