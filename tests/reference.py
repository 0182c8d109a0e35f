"""Brute-force reference implementations, row by row in plain Python."""

import math
import re

DATE_RE = re.compile(r"\A(?:\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2})\Z")
TIME_RE = re.compile(r"\A\d{2}:\d{2}:\d{2}\Z")


def observed_at(row):
    import datetime as dt
    d, t = row["retrieved_datestamp"], row["retrieved_timestamp"]
    if not (isinstance(d, str) and isinstance(t, str) and DATE_RE.match(d) and TIME_RE.match(t)):
        return None
    try:
        return dt.datetime.strptime(d.replace("/", "-") + " " + t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _coord(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def haversine(lat1, lon1, lat2, lon2):
    if None in (lat1, lon1, lat2, lon2):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    a = 1.0 if a > 1 else a
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def stream_trips(rows):
    """Trips of the streaming rule: arrival order, drop handled keys, change rule.

    Returns (trips, state) where state maps plate -> (origin, last key).
    """
    order = sorted(rows, key=lambda r: (r["file_landed_at"], r["source_file"], r["line_no"]))
    state, trips = {}, []
    for r in order:
        obs = observed_at(r)
        if obs is None:
            continue
        key = (obs, r["source_file"], r["line_no"])
        lat, lon = _coord(r["lat"]), _coord(r["lon"])
        cur = {"lat": lat, "lon": lon, "date": r["retrieved_datestamp"],
               "time": r["retrieved_timestamp"], "energy": r["energyLevel"]}
        st = state.get(r["plate"])
        if st is not None and key <= st[1]:
            continue
        if st is None:
            state[r["plate"]] = (cur, key)
            continue
        o = st[0]
        parked = (lat is not None and lon is not None and lat == o["lat"] and lon == o["lon"])
        if not parked:
            trips.append((r["plate"], o["lat"], o["lon"], o["date"], o["time"], o["energy"],
                          lat, lon, cur["date"], cur["time"], cur["energy"],
                          haversine(o["lat"], o["lon"], lat, lon)))
            state[r["plate"]] = (cur, key)
        else:
            state[r["plate"]] = (o, key)
    return trips, state
