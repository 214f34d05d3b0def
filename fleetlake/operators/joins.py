"""Joins of trips with the zone and code lookups.

Lookups carry no hint: Spark broadcasts a side that its size allows and
otherwise shuffles, and adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.schemas import TRIP_COLUMN_NAMES


def join_pickup_zone(trips: DataFrame, zones: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Add ``borough`` and ``zone`` of the pickup zone (``pulocationid = locationid``).

    Unmatched trips are dropped unless ``keep_unmatched`` is set, in which
    case they get NULL labels.

    The null-safe comparison gives the same rows as a plain one, since zones
    without an id are left out. A plain one would make Spark filter null ids
    before the trips are deduplicated, and the mean for imputed distances,
    which needs those trips too, could then not share that step.
    """
    z = zones.select("locationid", "borough", "zone").where("locationid IS NOT NULL")
    how = "left" if keep_unmatched else "inner"
    return trips.join(z, trips["pulocationid"].eqNullSafe(z["locationid"]), how).drop("locationid")


def decode_trip_codes(
    trips: DataFrame,
    vendors: DataFrame,
    ratecodes: DataFrame,
    payment_types: DataFrame,
    trip_types: DataFrame,
    store_fwd_flags: DataFrame,
) -> DataFrame:
    """Label vendor, rate code, payment type, trip type and store-and-forward flag.

    Codes match by numeric value (1.0 matches 1) and flags by exact text. A
    code without a lookup row, or NULL, gives a NULL label; every trip is kept.
    """
    lookups = [
        ("vendorid", vendors, "id", "vendor", "vendor"),
        ("ratecodeid", ratecodes, "id", "ratecode", "ratecode"),
        ("payment_type", payment_types, "id", "payment_type", "payment_type_label"),
        ("trip_type", trip_types, "id", "trip_type", "trip_type_label"),
        ("store_and_fwd_flag", store_fwd_flags, "y_n", "s", "store_and_fwd_label"),
    ]
    out = trips.select(*TRIP_COLUMN_NAMES)
    prepared = []
    for code_col, dim, key, label, alias in lookups:
        k = f"__key_{alias}"
        d = dim.select(F.col(key).alias(k), F.col(label).alias(alias))
        if code_col != "store_and_fwd_flag":
            d = d.withColumn(k, F.col(k).cast("double"))
        prepared.append(d)
    for (code_col, _, _, _, alias), d in zip(lookups, prepared):
        k = f"__key_{alias}"
        if code_col != "store_and_fwd_flag":
            cond = F.col(code_col).cast("double") == F.col(k)
        else:
            cond = F.col(code_col) == F.col(k)
        out = out.join(d, cond, "left").drop(k)
    return out


# --- DuckDB statement of the same result -------------------------------------

# Clean trips with their five labels, over ``clean_trips`` and the lookup tables.
DECODE_TRIP_CODES_SQL = """
SELECT t.*, v.vendor, r.ratecode, p.payment_type AS payment_type_label, tt.trip_type AS trip_type_label,
       f.s AS store_and_fwd_label
FROM clean_trips t
LEFT JOIN dim_vendor_id v ON CAST(t.vendorid AS DOUBLE) = CAST(v.id AS DOUBLE)
LEFT JOIN dim_ratecode r ON t.ratecodeid = CAST(r.id AS DOUBLE)
LEFT JOIN dim_payment_type p ON t.payment_type = CAST(p.id AS DOUBLE)
LEFT JOIN dim_trip_type tt ON t.trip_type = CAST(tt.id AS DOUBLE)
LEFT JOIN dim_store_fwd_flag f ON t.store_and_fwd_flag = f.y_n
"""
