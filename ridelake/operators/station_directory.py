"""Names and places of stations, from the further columns that some feeds deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parsing import is_plain_decimal
from ridelake.session import cut_lineage

EARTH_RADIUS = 6_371_000.0  # metres

# Headers, in lower case, of the start station's name and coordinates.
STATION_COLUMNS = {
    "station_name": ("start station", "start station name", "from station name", "from_station_name"),
    "start_lat": ("start_lat",),
    "start_lon": ("start_lon",),
}


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per company and start station: trips, most frequent name, number of
    names and most frequent coordinates.

    ``trips`` have the text columns of ``STATION_COLUMNS``. Ties go to the first
    name and to the least latitude, then longitude. Coordinates count as a pair of
    plain decimals only. Rows combine into counts before either is chosen, so a
    busy station brings no more rows than it has spellings.
    """
    station = ["company_name", "start_station"]
    placed = is_plain_decimal(F.col("start_lat")) & is_plain_decimal(F.col("start_lon"))
    place = F.when(placed, F.struct(F.col("start_lat").cast("double").alias("latitude"),
                                    F.col("start_lon").cast("double").alias("longitude")))
    counted = trips.where(F.col("start_station").isNotNull()).select(
        *station, "station_name", place.alias("place")).groupBy(*station, "station_name", "place").agg(
        F.count(F.lit(1)).alias("trips"))
    # Each count serves the names and the places, apart from each other.
    nothing = F.lit(None)
    halves = counted.select(*station, F.inline(F.array(
        F.struct(F.lit(True).alias("of_names"), F.col("station_name").alias("name"),
                 F.when(F.lit(False), F.col("place")).alias("place"), F.col("trips").alias("trips")),
        F.struct(F.lit(False).alias("of_names"), nothing.cast("string").alias("name"),
                 F.col("place").alias("place"), F.col("trips").alias("trips")))))
    summed = halves.groupBy(*station, "of_names", "name", "place").agg(F.sum("trips").alias("trips"))
    fewest_last = (-F.col("trips")).alias("rank")
    return summed.groupBy(*station).agg(
        F.sum(F.when(F.col("of_names"), F.col("trips"))).alias("trips"),
        F.min(F.when(F.col("name").isNotNull(), F.struct(fewest_last, "name"))).alias("_name"),
        F.count("name").alias("names"),
        F.min(F.when(F.col("place").isNotNull(), F.struct(fewest_last, "place"))).alias("_place")).select(
        *station, "trips", F.col("_name.name").alias("station_name"), "names",
        F.col("_place.place.latitude").alias("latitude"), F.col("_place.place.longitude").alias("longitude"))


def nearby_stations(stations: DataFrame, metres: float = 300.0) -> DataFrame:
    """Pairs of stations at most ``metres`` apart, of one company or of two, with their distance.

    ``stations`` are rows of ``station_directory``; those without valid coordinates are left
    out. Stations are sorted into cubes of that edge in space, so each meets only those in its
    own and the adjacent cubes. Unlike cells of latitude and longitude, cubes have the same
    size everywhere and no seam at the 180th meridian."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    position = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    placed = cut_lineage(stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        F.struct("company_name", F.col("start_station").alias("station")).alias("station"), latitude.alias("latitude"),
        longitude.alias("longitude"),
        *[F.floor(value * EARTH_RADIUS / metres).alias(axis) for axis, value in position.items()]))
    other = placed.select(*[F.col(c).alias(f"other_{c}") for c in ("station", "latitude", "longitude")], "x", "y", "z")
    for axis in position:
        other = other.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half_chord = (F.pow(F.sin((F.col("latitude") - F.col("other_latitude")) / 2), 2)
                  + F.cos("latitude") * F.cos("other_latitude")
                  * F.pow(F.sin((F.col("longitude") - F.col("other_longitude")) / 2), 2))
    distance = 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    return placed.join(other, list(position)).where(F.col("station") < F.col("other_station")).select(
        F.col("station.company_name").alias("first_company"), F.col("station.station").alias("first_station"),
        F.col("other_station.company_name").alias("second_company"), F.col("other_station.station").alias("second_station"),
        distance.alias("distance_m")).where(F.col("distance_m") <= metres)
