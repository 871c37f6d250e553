"""Declared schemas of the raw inputs and the output tables.

Inputs are read with these schemas instead of inferring types, so a changed
export fails loudly rather than silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


LANE_KEYS = ["trafikkregistreringspunkt", "vegreferanse", "navn", "dato", "fra_tidspunkt", "til_tidspunkt"]
LANE_MEASURES = ["trafikkmengde", "gyldige_passeringer", "gjennomsnittshastighet", "fraktil_85"]
LANE_COLUMNS = LANE_KEYS[:6] + ["felt"] + LANE_MEASURES

LANE_HOURS = T.StructType(_strings(*LANE_COLUMNS))

ACCIDENT_TEXT_COLUMNS = [
    "vegsystemreferanse", "ulykkesdato", "ulykkesklokkeslett", "fartsgrense_kmh", "vaerforhold",
    "foreforhold", "lysforhold", "vegbelysning_ny", "vegbredde_m", "vegtype", "kjorefelttype", "geometri",
]
ACCIDENT_EXPORT = T.StructType([T.StructField("ulykke_id", L, True)] + _strings(*ACCIDENT_TEXT_COLUMNS))

SPEED_LIMIT_EXPORT = T.StructType(
    [T.StructField("objekt_id", L, True)]
    + _strings("vegsystemreferanse", "fartsgrense_kmh", "startdato", "sluttdato")
)

SEED_DOCUMENTS = T.StructType([
    T.StructField("line_no", L, True),
    T.StructField("collection", S, True),
    T.StructField("body", S, True),
])

HOUR_NODE = T.StructType([
    T.StructField("from", S, True),
    T.StructField("to", S, True),
    T.StructField("total", T.StructType([
        T.StructField("coverage", T.StructType([T.StructField("percentage", D, True)]), True),
        T.StructField("volumeNumbers", T.StructType([T.StructField("volume", L, True)]), True),
    ]), True),
])

TRAFFIC_DATA_BODY = T.StructType([
    T.StructField("trafficRegistrationPoint", T.StructType([
        T.StructField("id", S, True),
        T.StructField("location", T.StructType([
            T.StructField("coordinates", T.StructType([
                T.StructField("latLon", T.StructType([
                    T.StructField("lon", D, True),
                    T.StructField("lat", D, True),
                ]), True),
            ]), True),
            T.StructField("roadReference", T.StructType([T.StructField("shortForm", S, True)]), True),
        ]), True),
    ]), True),
    T.StructField("volume", T.StructType([
        T.StructField("byHour", T.StructType([
            T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", HOUR_NODE, True)]), True), True),
        ]), True),
    ]), True),
])

VOLUME_RESPONSES = T.StructType([
    T.StructField("request_id", L, True),
    T.StructField("requested_trpid", S, True),
    T.StructField("from_param", S, True),
    T.StructField("to_param", S, True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("trafficData", TRAFFIC_DATA_BODY, True),
])

# The body of one saved API response file: {"data": {"trafficData": ...}} plus
# the request id and the fetch time in epoch milliseconds.
RESPONSE_FILE = T.StructType([
    T.StructField("request_id", L, True),
    T.StructField("requested_trpid", S, True),
    T.StructField("from_param", S, True),
    T.StructField("to_param", S, True),
    T.StructField("fetched_at", L, True),
    T.StructField("data", T.StructType([T.StructField("trafficData", TRAFFIC_DATA_BODY, True)]), True),
])

RAW_INPUTS = {
    "lane_hours": LANE_HOURS,
    "volume_responses": VOLUME_RESPONSES,
    "accident_export": ACCIDENT_EXPORT,
    "speed_limit_export": SPEED_LIMIT_EXPORT,
    "seed_documents": SEED_DOCUMENTS,
}

# Output tables (column order matters: it is the published layout).
HOURLY_SPEED = T.StructType(
    _strings(*LANE_KEYS)
    + [T.StructField("trafikkmengde", L), T.StructField("gyldige_passeringer", L),
       T.StructField("gjennomsnittshastighet", D), T.StructField("fraktil_85", D)]
)

TRAFFIC_DATA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("trpid", S),
    T.StructField("coverage", D),
    T.StructField("volume", L),
    T.StructField("average_speed", D),
    T.StructField("85fractile_speed", D),
])

STATIONS = T.StructType([
    T.StructField("trpid", S),
    T.StructField("road_reference", S),
    T.StructField("name", S),
    T.StructField("lon", D),
    T.StructField("lat", D),
    T.StructField("speed_limit", T.IntegerType()),
])

SEGMENTS = T.StructType([
    T.StructField("objekt_id", L),
    T.StructField("vegreferanse", S),
    T.StructField("road", S),
    T.StructField("section", S),
    T.StructField("fartsgrense", T.IntegerType()),
    T.StructField("meter_fra", T.IntegerType()),
    T.StructField("meter_til", T.IntegerType()),
])
