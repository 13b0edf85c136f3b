"""Distance to the nearest of many places on a sphere.

Places and points become points in space, so there is no seam at the date line or the
poles. Places fill a grid of cubes, each cube holding 64 smaller ones. A point walks
down the levels: it looks at the cubes inside those it kept, each of which names one of
its places, and drops the cubes that lie further away than the best place named so
far. So a point meets a few cubes per level, however many places there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Cubes of the last level are about 200 metres wide; the places inside are then compared one by one.
LEVELS = 8

SPACE = (
    "cos(radians(latitude)) * cos(radians(longitude)) AS {0}x",
    "cos(radians(latitude)) * sin(radians(longitude)) AS {0}y",
    "sin(radians(latitude)) AS {0}z",
)


def _cell(axis: str, level: int) -> str:
    return f"least(bigint(floor(({axis} + 1) * {4**level / 2})), {4**level - 1})"


def _cube(prefix: str, level: int) -> str:
    """The cube of a level that a point in space lies in, as one text."""
    return "concat_ws(' ', " + ", ".join(_cell(prefix + axis, level) for axis in "xyz") + ")"


def _gap(axis: str, level: int) -> str:
    """How far a point lies outside a cube along one axis."""
    width = 2 / 4**level
    return f"greatest(0D, low_{axis} * {width} - 1 - {axis}, {axis} - ((low_{axis} + 1) * {width} - 1))"


CHORD = "sqrt(pow(x - px, 2) + pow(y - py, 2) + pow(z - pz, 2))"


def nearest_km(points: DataFrame, places: DataFrame) -> DataFrame:
    """``latitude``, ``longitude`` and ``km`` to the nearest place, for every distinct point.

    Both frames have ``latitude`` and ``longitude`` in degrees, without NULLs. Without
    places the result is empty.
    """
    degrees = ["double(latitude) AS latitude", "double(longitude) AS longitude"]
    found = points.selectExpr(*degrees).distinct().selectExpr(
        "latitude", "longitude", *[e.format("") for e in SPACE]
    ).selectExpr("*", "'0 0 0' AS cube")
    spots = places.selectExpr(*degrees).distinct().selectExpr(*[e.format("p") for e in SPACE])
    point = "OVER (PARTITION BY latitude, longitude)"
    for level in range(1, LEVELS + 1):
        cubes = spots.groupBy(
            F.expr(_cube("p", level - 1)).alias("cube"), *[F.expr(_cell(f"p{a}", level)).alias(f"low_{a}") for a in "xyz"]
        ).agg(F.expr("min(struct(px, py, pz)) AS named")).selectExpr("*", "named.px", "named.py", "named.pz")
        seen = found.join(cubes, "cube").selectExpr(
            "latitude", "longitude", "x", "y", "z", "concat_ws(' ', low_x, low_y, low_z) AS cube",
            f"sqrt({' + '.join(f'pow({_gap(a, level)}, 2)' for a in 'xyz')}) AS least", f"min({CHORD}) {point} AS best",
        )
        found = seen.where("least <= best + 1e-12").select("latitude", "longitude", "x", "y", "z", "cube")
    inside = spots.selectExpr("*", f"{_cube('p', LEVELS)} AS cube")
    return found.join(inside, "cube").groupBy("latitude", "longitude").agg(
        F.expr(f"2 * {EARTH_KM} * asin(least(1D, min({CHORD}) / 2)) AS km")
    )
