"""Physical quantities derived from catalog entries and instrument codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_extract,
    substring,
    try_divide,
    try_element_at,
    upper,
    when,
)

from magnetide.domain import (
    FLARE_CLASS_FLUX,
    KP_CODE_SCALE,
    KP_FILL_CODE,
    STORM_KP,
    SUN_EARTH_KM,
)
from magnetide.functions.columns import ColumnOrName, as_column
from magnetide.functions.text import DECIMAL_NUMBER, finite_or_null
from magnetide.functions.time import HOUR_SECONDS


def decode_scaled(
    code: ColumnOrName, sentinel: int = KP_FILL_CODE, divisor: float = KP_CODE_SCALE
) -> Column:
    """Decode a scaled integer, mapping the sentinel to null. The defaults decode Kp."""
    code = as_column(code)
    return when(code != sentinel, code / float(divisor))


def is_storm(kp: ColumnOrName = "kp") -> Column:
    """Return whether ``kp`` is at or above the storm threshold, or null if it is missing."""
    return as_column(kp) >= STORM_KP


def class_to_flux(flare_class: ColumnOrName) -> Column:
    """Convert a flare class such as ``M2.5`` or ``m2.5`` to X-ray flux, or 0 if it cannot be parsed."""
    magnitude = regexp_extract(
        flare_class, rf"\A[A-Za-z]\s*({DECIMAL_NUMBER})\s*\z", 1
    ).try_cast("double")
    flux_by_class = create_map(
        *(lit(item) for pair in FLARE_CLASS_FLUX.items() for item in pair)
    )
    base_flux = try_element_at(flux_by_class, upper(substring(flare_class, 1, 1)))
    return coalesce(finite_or_null(magnitude) * base_flux, lit(0.0))


def travel_hours(speed: ColumnOrName, distance_km: float = SUN_EARTH_KM) -> Column:
    """Return the travel time in hours at a constant speed in km/s, or null if the speed is 0."""
    return try_divide(lit(distance_km), speed) / float(HOUR_SECONDS)


def halo_flag(position_angle: ColumnOrName) -> Column:
    """Return 1 if the catalog's position angle contains ``Halo`` (case-sensitive), otherwise 0."""
    return as_column(position_angle).contains("Halo").cast("int")
