"""City-specific constants and tuning knobs, kept in one place.

Every operator takes these as parameters with the defaults below, so another
city (or another projection, radius or cut-off) needs no code change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Borough aliases: upper-cased, stripped text on the left, canonical name on the right.
BOROUGH_ALIASES: dict[str, str] = {
    "MANHATTAN": "Manhattan",
    "MN": "Manhattan",
    "BRONX": "Bronx",
    "BX": "Bronx",
    "BROOKLYN": "Brooklyn",
    "BK": "Brooklyn",
    "QUEENS": "Queens",
    "QN": "Queens",
    "STATEN ISLAND": "Staten Island",
    "SI": "Staten Island",
}

# Borough digits used by the sales feed, 1 to 5.
BOROUGH_DIGITS: dict[int, str] = {
    1: "Manhattan",
    2: "Bronx",
    3: "Brooklyn",
    4: "Queens",
    5: "Staten Island",
}

BOROUGH_NAMES: tuple[str, ...] = ("Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island")

# Land-use codes 1 to 11 and their labels; anything else is "Other". Code 11 is vacant land.
LANDUSE_LABELS: dict[int, str] = {
    1: "One/Two Family",
    2: "Multi-Family Walkup",
    3: "Multi-Family Elevator",
    4: "Mixed Residential/Commercial",
    5: "Commercial/Office",
    6: "Industrial",
    7: "Transportation",
    8: "Public Facilities",
    9: "Open Space",
    10: "Parking",
    11: "Vacant Land",
}
VACANT_LANDUSE = 11

# Distance bands (metres) for the transit report: upper bounds and labels.
TRANSIT_BANDS: tuple[tuple[int, float, str], ...] = (
    (1, 400.0, "<400m"),
    (2, 800.0, "400–800m"),
    (3, 1500.0, "800–1500m"),
    (4, math.inf, ">1500m"),
)

# Tokens a headered CSV stage reads back as null.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
)

FEET_PER_METRE_FACTOR = 0.3048  # the pipeline converts feet to metres with this factor


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels on an ellipsoid.

    Defaults are the New York Long Island state plane (EPSG:2263) in US survey
    feet on GRS80; the datum shift from WGS84 is ignored.
    """

    semi_major_m: float = 6378137.0
    inverse_flattening: float = 298.257222101
    parallel_1_deg: float = 41.0 + 2.0 / 60.0
    parallel_2_deg: float = 40.0 + 40.0 / 60.0
    origin_lat_deg: float = 40.0 + 10.0 / 60.0
    origin_lon_deg: float = -74.0
    false_easting_ft: float = 984250.0
    false_northing_ft: float = 0.0
    metres_per_unit: float = 1200.0 / 3937.0

    def constants(self) -> dict[str, float]:
        """Closed-form constants (Snyder 1987, eqs. 15-9 to 15-11)."""
        f = 1.0 / self.inverse_flattening
        e2 = 2 * f - f * f
        e = math.sqrt(e2)
        a = self.semi_major_m / self.metres_per_unit

        def m(phi: float) -> float:
            return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

        def t(phi: float) -> float:
            s = math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1_deg, self.parallel_2_deg, self.origin_lat_deg))
        n = math.log(m(p1) / m(p2)) / math.log(t(p1) / t(p2))
        big_f = m(p1) / (n * t(p1) ** n)
        rho0 = a * big_f * t(p0) ** n
        return {
            "e": e,
            "n": n,
            "aF": a * big_f,
            "rho0": rho0,
            "lon0": math.radians(self.origin_lon_deg),
            "x0": self.false_easting_ft,
            "y0": self.false_northing_ft,
        }


@dataclass(frozen=True)
class CityConfig:
    """Everything city-specific the cleaning and merge steps need."""

    borough_aliases: dict[str, str] = field(default_factory=lambda: dict(BOROUGH_ALIASES))
    borough_digits: dict[int, str] = field(default_factory=lambda: dict(BOROUGH_DIGITS))
    landuse_labels: dict[int, str] = field(default_factory=lambda: dict(LANDUSE_LABELS))
    vacant_landuse: int = VACANT_LANDUSE
    lat_range: tuple[float, float] = (40.4, 41.0)
    lon_range: tuple[float, float] = (-74.3, -73.6)
    min_year_built: float = 1800.0
    as_of_year: int = 2025
    permit_cutoff: str = "2015-01-01"
    permit_types: tuple[str, ...] = ("NB", "A1")
    new_building_type: str = "NB"
    transit_radius_m: float = 800.0
    lot_cap_quantile: float = 0.99
    sales_trim_quantile: float = 0.99
    label_quantile: float = 0.75
    projection: LambertConic = field(default_factory=LambertConic)


DEFAULT_CITY = CityConfig()
