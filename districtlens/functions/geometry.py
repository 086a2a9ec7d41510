"""Planar projection of longitude/latitude as a closed-form column expression.

The Lambert conformal conic (Snyder 1987, ch. 15) is written with built-in
math functions, so a table of any size is projected inside whole-stage codegen
with no per-row library call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from districtlens.config import LambertConic


def project_lambert(lon_deg: Column, lat_deg: Column, proj: LambertConic | None = None) -> tuple[Column, Column]:
    """Return (x, y) in the projection's linear unit for degrees of longitude and latitude."""
    k = (proj or LambertConic()).constants()
    e, n, a_f, rho0 = k["e"], k["n"], k["aF"], k["rho0"]
    phi = F.radians(lat_deg)
    sin_phi = F.sin(phi)
    t = F.tan(F.lit(3.141592653589793 / 4) - phi / 2) / F.pow(
        (F.lit(1.0) - F.lit(e) * sin_phi) / (F.lit(1.0) + F.lit(e) * sin_phi), F.lit(e / 2)
    )
    rho = F.lit(a_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * (F.radians(lon_deg) - F.lit(k["lon0"]))
    x = F.lit(k["x0"]) + rho * F.sin(theta)
    y = F.lit(k["y0"]) + F.lit(rho0) - rho * F.cos(theta)
    return x, y
