"""A small raw delivery, made up for the tests and partly broken on purpose."""

import json
from pathlib import Path

RING = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]


def feature(
    movement_id, display_name, coordinates=(RING,), geometry_type: str = "Polygon"
) -> dict:
    return {
        "type": "Feature",
        "properties": {
            "MOVEMENT_ID": movement_id,
            "DISPLAY_NAME": display_name,
            "TRACT": [1],
        },
        "geometry": {"type": geometry_type, "coordinates": coordinates},
    }


def make_feature_collection(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=1)


def write_raw_folder(folder: Path) -> str:
    """Write the sample raw files to `folder` and return its path.

    Zone 1 is the unit square and zone 2 is adjacent to it on the east.
    """
    east_ring = [[x + 1, y] for x, y in RING]
    zones_geojson = make_feature_collection(
        feature("1", ' Praça "Nova" '),
        feature(2, None, [east_ring]),
        feature("x", "bad"),
    )
    files = {
        "travel_times/a.csv": [
            "a,b,c,d,e,f,g",
            "1,2,7,400.25,100,390,1.2",
            "2,5000000001,0,,3,4,5",
        ],
        "travel_times/b.csv": ["from,to,hour,m,s,gm,gs", "1,2,7,400.25,100,390,1.2"],
        "traversals/cells.csv": [
            "hexid,dayType,traversals,wktGeometry",
            *[' a ,weekday,5,"POLYGON ((0 0, 3 0, 3 3, 0 0))"'] * 2,
            "b,weekend,,",
            '"",weekday,1,POLYGON EMPTY',
        ],
        "taxi_trips/january.txt": [
            "NAME|Origin_Block_Longitude|ORIGINDATETIME_TR|ORIGIN_BLOCK_LATITUDE",
            *['"a | ""b"" \\"|2.5|02/01/2024 07:05|1.5'] * 2,
            "c|| 02/01/2024 07:05|0",
            "d|2.5|02/01/2024 07:05|",
        ],
        "zone_files/city=007/file_id=1/map.geojson": [zones_geojson],
        "zone_files/city=007/file_id=2/map.geojson": [zones_geojson[:200]],
    }
    for relative_path, lines in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)
