"""Column lists and schemas of the stored layers.

The fact table (mart) holds one row per trip line of a loaded monthly file.
Raw rows keep every delivered field as text; staging types the times and
cleans the text; the mart adds the ride date and the duration.
"""

from pyspark.sql import types as T

# Columns of the trip mart, in table order.
MART_COLUMNS = (
    "ride_id",
    "ride_date",
    "started_at",
    "ended_at",
    "member_casual",
    "rideable_type",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "ride_duration_sec",
    "source_file",
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("ride_date", T.DateType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("member_casual", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("ride_duration_sec", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Fields of a delivered monthly CSV file, in header order; all read as text.
CSV_FIELDS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in CSV_FIELDS])

# Raw layer: the CSV fields plus the delivery they came from.
RAW_COLUMNS = CSV_FIELDS + ("source_file", "file_modified_at")

RAW_SCHEMA = T.StructType(
    list(CSV_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampNTZType()),
    ]
)

# Text fields that staging trims (white space at both ends, empty to NULL).
CLEANED_TEXT_FIELDS = (
    "ride_id",
    "member_casual",
    "rideable_type",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
)

# Staging layer columns, in table order.
STAGED_COLUMNS = (
    "ride_id",
    "started_at",
    "ended_at",
    "member_casual",
    "rideable_type",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "source_file",
    "file_modified_at",
)

# Daily additive rollup by rider and bike type.
ROLLUP_KEYS = ("ride_date", "member_casual", "rideable_type")
ROLLUP_COLUMNS = ROLLUP_KEYS + ("trips", "duration_sum", "duration_count")
