"""Names shared by the operators: table columns, unit keys and the published layout."""

# A fetch unit: one request to the feed for a station, data year and month.
UNIT = ["station_id", "data_year", "req_month"]

# An ingest unit: a station and data year, the grain of quality records.
INGEST_UNIT = ["station_id", "data_year"]

# Columns of the readings landing log, in table order.
READINGS_COLUMNS = [
    "station_id", "data_year", "req_month", "fetch_id", "fetched_at", "obs_ts",
    "year", "month", "day", "time_lst", "temp_c", "temp_flag", "dew_point_c",
    "rel_hum_pct", "precip_mm", "wind_dir_10s_deg", "wind_spd_kmh", "visibility_km",
    "stn_press_kpa", "hmdx", "wind_chill", "weather",
]

# Monthly statistics per station and calendar month of the reading time.
MONTHLY_COLUMNS = [
    "station_id", "year", "month", "temperature_celsius_avg", "temperature_celsius_min",
    "temperature_celsius_max", "date_month",
]

# The published monthly table, in the order the analysis expects.
PUBLISHED_COLUMNS = [
    "station_name", "climate_id", "latitude", "longitude", "date_month", "feature_id", "map",
    "temperature_celsius_avg", "temperature_celsius_min", "temperature_celsius_max",
    "temperature_celsius_yoy_avg",
]

PUBLISHED_SCHEMA_DDL = (
    "station_name string, climate_id string, latitude double, longitude double, "
    "date_month string, feature_id string, map string, temperature_celsius_avg double, "
    "temperature_celsius_min double, temperature_celsius_max double, "
    "temperature_celsius_yoy_avg double"
)

# The station dimension as the publication uses it.
PLACE_COLUMNS = ["climate_id", "station_name", "feature_id", "latitude", "longitude", "map"]
