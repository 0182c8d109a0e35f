"""Explicit schemas of the datasets the library reads and writes."""

from pyspark.sql import types as T

# One row per vehicle listed in a landed snapshot file.
CAR_SIGHTINGS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("plate", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("energyLevel", T.IntegerType()),
    T.StructField("retrieved_datestamp", T.StringType()),
    T.StructField("retrieved_timestamp", T.StringType()),
])

# The seven columns of a snapshot CSV file, in file order.
SNAPSHOT_COLUMNS = ["id", "plate", "lat", "lon", "energyLevel",
                    "retrieved_datestamp", "retrieved_timestamp"]


def snapshot_schema(coord_type: str = "double") -> T.StructType:
    """Schema of a snapshot CSV; ``coord_type`` is ``double`` or ``float``."""
    coord = {"double": T.DoubleType(), "float": T.FloatType()}[coord_type]
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("lat", coord),
        T.StructField("lon", coord),
        T.StructField("energyLevel", T.IntegerType()),
        T.StructField("retrieved_datestamp", T.StringType()),
        T.StructField("retrieved_timestamp", T.StringType()),
    ])


# One element of a feed response: three nested objects.  Coordinates and the
# energy level are read as text so that quoted numbers survive decoding; they
# are cast afterwards.
FEED_ELEMENT_RAW = T.StructType([
    T.StructField("status", T.StructType([T.StructField("energyLevel", T.StringType())])),
    T.StructField("description", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("plate", T.StringType())])),
    T.StructField("location", T.StructType([
        T.StructField("position", T.StructType([
            T.StructField("lat", T.StringType()), T.StructField("lon", T.StringType())]))])),
])

FEED_ELEMENT = T.StructType([
    T.StructField("status", T.StructType([T.StructField("energyLevel", T.IntegerType())])),
    T.StructField("description", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("plate", T.StringType())])),
    T.StructField("location", T.StructType([
        T.StructField("position", T.StructType([
            T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))])),
])

LAST_SEEN_TRIPS = T.StructType([
    T.StructField("plate", T.StringType()),
    T.StructField("lat1", T.DoubleType()), T.StructField("long1", T.DoubleType()),
    T.StructField("lat2", T.DoubleType()), T.StructField("long2", T.DoubleType()),
    T.StructField("time1", T.TimestampNTZType()), T.StructField("time2", T.TimestampNTZType()),
])

CHANGE_TRIP_COLUMNS = ["plate", "from_lat", "from_lon", "from_date", "from_time", "from_energylevel",
                       "to_lat", "to_lon", "to_date", "to_time", "to_energylevel", "distance_km"]

CHANGE_TRIPS = T.StructType([
    T.StructField("plate", T.StringType()),
    T.StructField("from_lat", T.DoubleType()), T.StructField("from_lon", T.DoubleType()),
    T.StructField("from_date", T.StringType()), T.StructField("from_time", T.StringType()),
    T.StructField("from_energylevel", T.IntegerType()),
    T.StructField("to_lat", T.DoubleType()), T.StructField("to_lon", T.DoubleType()),
    T.StructField("to_date", T.StringType()), T.StructField("to_time", T.StringType()),
    T.StructField("to_energylevel", T.IntegerType()),
    T.StructField("distance_km", T.DoubleType()),
])

VEHICLE_STATE_COLUMNS = ["plate", "from_lat", "from_lon", "from_energylevel", "from_date",
                         "from_time", "last_observed_at"]
