"""Join requests to the region and load area lookup tables.

No join hints are used: Spark broadcasts a lookup table if its measured size allows, and shuffles otherwise.
"""

from pyspark.sql import DataFrame

from busbar.operators.frames import with_formulas


def resolve_locations(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Use the request's `lat` and `lon` if both are set, else its region's. Set `error` if neither is available."""
    region_coords = regions.selectExpr(
        "region", "lat AS listed_lat", "lon AS listed_lon"
    )
    has_coords = "lat IS NOT NULL AND lon IS NOT NULL"
    location_exprs = {
        "lat": f"IF({has_coords}, lat, listed_lat)",
        "lon": f"IF({has_coords}, lon, listed_lon)",
        "error": f"IF({has_coords} OR listed_lat IS NOT NULL, NULL, 'unknown_region')",
    }
    return with_formulas(
        requests.join(region_coords, "region", "left"), location_exprs
    ).drop("listed_lat", "listed_lon")


def resolve_areas(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the `area_code` for each request's country, or set `error` if the country is unknown."""
    joined = requests.join(areas, "country", "left")
    return with_formulas(
        joined, {"error": "IF(area_code IS NULL, 'unknown_country', NULL)"}
    )
