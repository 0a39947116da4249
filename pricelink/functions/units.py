"""Container sizes: how many gallons one unit of measure holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gallon rules in priority order; the first that matches wins.  A rule reads either the
# unit-of-measure text ("uom_contains") or the item code ("item_endswith").
DEFAULT_GALLON_RULES: tuple[tuple[str, str, float], ...] = (
    ("uom_contains", "250", 250.0),
    ("uom_contains", "180", 180.0),
    ("uom_contains", "55", 55.0),
    ("uom_contains", "5", 5.0),
    ("item_endswith", "02", 180.0),
    ("item_endswith", "250", 250.0),
)


def gallons_per_unit(uom: Column, item: Column, rules=DEFAULT_GALLON_RULES) -> Column:
    """Gallons per unit from the first matching rule, NULL when none matches.

    Matching is on substrings, as the source system does: ``15 GAL`` and ``TOTE275`` both
    read as 5 gallons.  A NULL unit matches no unit rule.
    """
    expr = None
    for kind, text, gallons in rules:
        if kind == "uom_contains":
            cond = uom.contains(text)
        elif kind == "item_endswith":
            cond = item.endswith(text)
        else:
            raise ValueError(f"unknown gallon rule kind {kind!r}")
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(gallons)) if expr is None else expr.when(cond, F.lit(gallons))
    return expr.otherwise(F.lit(None).cast("double"))
