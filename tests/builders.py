"""Small sighting tables built by the tests themselves."""

import datetime as dt

from curbtrace.schemas import CAR_SIGHTINGS

BASE_LANDED = dt.datetime(2024, 11, 10, 17, 0, 0)


def sighting(plate, lat, lon, minute, energy=46, day="2024/11/10", second=0, line=1,
             area="area-000", landed=None, file_minute=None, id_=None, time_text=None):
    """One car_sightings row; ``minute`` counts minutes after 09:00 of ``day``."""
    sep = "-" if "-" in day else "/"
    y, mo, d = (int(x) for x in day.replace("-", "/").split("/"))
    try:
        start = dt.datetime(y, mo, d, 9, 0)
    except ValueError:
        start = dt.datetime(y, mo, 1, 9, 0)
    seen = start + dt.timedelta(minutes=minute, seconds=second)
    polled = start + dt.timedelta(minutes=file_minute if file_minute is not None else minute)
    source = f"inbox/{area}/fleet_{polled:%Y_%m_%d_%H_%M}.csv"
    date_text = seen.strftime(f"%Y{sep}%m{sep}%d") if start.day == d else day
    return {
        "source_file": source,
        "file_landed_at": landed or (BASE_LANDED + dt.timedelta(minutes=minute)),
        "line_no": line, "id": id_ or f"id-{plate}", "plate": plate,
        "lat": None if lat is None else float(lat), "lon": None if lon is None else float(lon),
        "energyLevel": energy, "retrieved_datestamp": date_text,
        "retrieved_timestamp": time_text if time_text is not None else seen.strftime("%H:%M:%S"),
    }


def frame(spark, rows):
    cols = CAR_SIGHTINGS.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], CAR_SIGHTINGS)


def track(plate, positions, every=5, start=0, **kw):
    """A vehicle seen every ``every`` minutes at the given positions ('A', ...)."""
    coords = {"A": (1.0, 2.0), "B": (3.0, 3.0), "C": (5.0, 5.0), "D": (5.0, 16.0), None: (None, None)}
    rows = []
    for i, p in enumerate(positions):
        lat, lon = coords[p] if p in coords else p
        rows.append(sighting(plate, lat, lon, start + i * every, **kw))
    return rows
