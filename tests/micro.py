"""A tiny hand-made feed with known answers (made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import io

from transit_spark.contracts import COLUMNS, TABLES, raw_schema

MICRO_FEED = {
    "agency": """agency_id,agency_name,agency_url,agency_timezone,agency_phone,agency_lang
A1,Demo Transit,https://example.org,Asia/Kuala_Lumpur,,en
""",
    "routes": '''route_id,agency_id,route_short_name,route_long_name,route_desc,route_type,route_color,route_text_color,category,status
RA,A1,LA,Alpha Line,"North, then ""east""",1,E57200,FFFFFF,LRT,valid
RB,A1,LB,Beta Line,,1,047940,FFFFFF,MRT,valid
RC,A1,LC,Gamma Line,,0,007A33,000000,,planned
''',
    "stops": """stop_id,stop_name,stop_lat,stop_lon,category,route_id,geometry,isOKU,status,search
S1,Central,3.10,101.60,LRT,RA,,true,valid,central
S1,Central,3.10,101.60,LRT,RB,,true,valid,central
S2,Market,3.11,101.61,LRT,RA,,false,valid,market
S3,Park,3.12,101.62,LRT,RA,,1,valid,park
S3,Park,3.12,101.62,MRT,RB,,1,valid,park
S4,Depot,3.13,101.63,MRT,,,,valid,depot
""",
    "trips": """route_id,service_id,trip_id,trip_headsign,direction_id,shape_id
RA,WK,T1,To Park,0,H1
RB,WK,T2,To Central,1,H2
RB,WE,T3,To Airport,0,H2
""",
    "stop_times": """route_id,direction_id,trip_id,arrival_time,departure_time,stop_id,stop_sequence
LA,0,T1,6:00:00,6:00:20,S1,1
LA,0,T1,06:02:30,06:02:50,S2,2
LA,0,T1,06:05:00,06:05:20,S3,3
LB,1,T2,08:00:00,08:00:30,S3,1
LB,1,T2,08:20:00,08:20:30,S1,2
LB,0,T3,09:00:00,09:00:30,S1,1
LB,0,T3,09:10:00,09:10:30,S9,2
""",
    "calendar": """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20240101,20241231
WE,0,0,0,0,0,1,1,20240101,20241231
""",
    "frequencies": """trip_id,start_time,end_time,headway_secs
T1,06:00:00,06:20:00,600
T1,06:20:00,06:45:00,900
T2,23:30:00,24:00:00,1800
T2,10:00:00,09:59:00,600
""",
    "shapes": """shape_id,shape_pt_lon,shape_pt_lat,shape_pt_sequence
H1,101.60,3.10,1
H1,101.62,3.12,2
""",
}

LOADED_AT = dt.datetime(2024, 1, 8, 1, 2, 3)


def parse(text: str) -> tuple[list[str], list[list[str | None]]]:
    rows = list(csv.reader(io.StringIO(text)))
    return rows[0], [[v if v != "" else None for v in r] for r in rows[1:]]


def raw_tables(spark, feed: dict[str, str] = MICRO_FEED, category: str = "demo", batch_id: str = "20240108T010203Z",
               loaded_at: dt.datetime = LOADED_AT) -> dict:
    out = {}
    for table in TABLES:
        header, rows = parse(feed.get(table, ",".join(COLUMNS[table]) + "\n"))
        records = []
        for r in rows:
            by_name = dict(zip(header, r))
            records.append(tuple(by_name.get(col) for col in COLUMNS[table]) + (category, batch_id, loaded_at))
        out[table] = spark.createDataFrame(records, raw_schema(table))
    return out
