"""Message formatting for price alerts."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_PREFIX = "[price alert] "

# One template per trend. Available placeholders: symbol, price, previous, change and percent.
ALERT_TEMPLATES = {
    "start": "{symbol}: tracking started at ${price}",
    "up": "{symbol}: ${price}, up +${change} (+{percent}%), was ${previous}",
    "down": "{symbol}: ${price}, down -${change} ({percent}%), was ${previous}",
    "flat": "{symbol}: ${price}, flat (0.00%), was ${previous}",
}


def format_money(amount: Column | str) -> Column:
    """Format with thousands separators and two decimals, rounding the exact binary value half-even."""
    return F.format_number(amount, 2)


def format_percent(percent: Column | str) -> Column:
    """Format like :func:`format_money`, but without thousands separators."""
    return F.replace(format_money(percent), F.lit(","))


def format_alert_message(templates: Mapping[str, str] = ALERT_TEMPLATES) -> Column:
    """Render the alert message for a price change row using the template for its ``trend``."""
    fields = {
        "symbol": F.col("symbol"),
        "price": format_money("price_usd"),
        "previous": format_money("previous_price"),
        "change": format_money(F.abs("diff")),
        "percent": format_percent("pct_change"),
    }
    return F.coalesce(
        *(
            F.when(F.col("trend") == trend, _render_template(template, fields))
            for trend, template in templates.items()
        )
    )


def build_webhook_body(message: Column, prefix: str = ALERT_PREFIX) -> Column:
    """Build the JSON request body for ``message``, prepending ``prefix``."""
    return F.to_json(F.struct(F.concat(F.lit(prefix), message).alias("content")))


def extract_webhook_message(body: Column, prefix: str = ALERT_PREFIX) -> Column:
    """Extract the message from a request body; the inverse of :func:`build_webhook_body`."""
    return F.substr(F.get_json_object(body, "$.content"), F.lit(len(prefix) + 1))


def _render_template(template: str, fields: Mapping[str, Column]) -> Column:
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is not None:
            parts.append(fields[field])
    return F.concat(*parts)
