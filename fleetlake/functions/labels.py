"""Display labels derived from codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Airport zone ids and the label shown for trips dropped off there.
AIRPORT_LABELS: dict[int, str] = {
    1: "Newark Airport (EWR)",
    132: "JFK Airport (JFK)",
    138: "LaGuardia Airport (LGA)",
}

# Zone names of the three airports in the zone lookup.
AIRPORT_ZONE_NAMES = ["JFK Airport", "LaGuardia Airport", "Newark Airport"]


def airport_label(location_id: Column | str) -> Column:
    """Label of an airport zone id (1, 132, 138); NULL for any other id."""
    c = F.col(location_id) if isinstance(location_id, str) else location_id
    expr = None
    for code, label in AIRPORT_LABELS.items():
        expr = (F.when if expr is None else expr.when)(c == code, F.lit(label))
    return expr
