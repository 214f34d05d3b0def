"""DuckDB statements that restate the trip jobs, used to check them.

``with_trip_relations(body)`` prefixes a statement with the relations
``conformed_trips``, ``clean_trips`` and ``outlier_trips`` defined over the
raw tables ``yellow_tripdata`` and ``green_tripdata``, so a report's
statement can be written against the fact the way the warehouse holds it.
"""

from __future__ import annotations

from fleetlake.operators.clean import CLEAN_TRIPS_SQL, OUTLIER_TRIPS_SQL
from fleetlake.operators.conform import CONFORMED_TRIPS_SQL


def with_trip_relations(body: str) -> str:
    """``body`` with the three trip relations defined in front of it.

    A body that starts with its own ``WITH`` keeps its relations after the
    trip relations.
    """
    head = (
        f"WITH conformed_trips AS ({CONFORMED_TRIPS_SQL}),\n"
        f"clean_trips AS ({CLEAN_TRIPS_SQL}),\n"
        f"outlier_trips AS ({OUTLIER_TRIPS_SQL})"
    )
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return f"{head},\n{text[5:]}"
    return f"{head}\n{text}"
