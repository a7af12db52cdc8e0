"""A plain-Python statement of change capture, used only to check the Spark jobs.

It reads snapshot bodies one by one with the standard JSON parser and walks the polls in
order, remembering the last version of each id, exactly as the capture rules say.
"""

from __future__ import annotations

import json
import math

PROPS_DOUBLE = ["mag"]
PROPS_LONG = ["time", "updated"]
PROPS_INT = ["tsunami", "sig"]
PROPS_STRING = ["place", "magType", "type", "title", "url"]

_ABSENT = object()


def parse_body(body):
    """``(rejected, features)`` of one body."""
    if body is None or body == "":
        return False, []
    try:
        doc = json.loads(body)
    except ValueError:
        return True, []
    if not isinstance(doc, dict):
        return False, []
    feats = doc.get("features")
    if feats is None:
        return False, []
    if not isinstance(feats, list):
        return True, []
    return False, feats


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _as_long(v):
    return v if _is_int(v) else None


def _as_double(v):
    if _is_int(v) or isinstance(v, float):
        return float(v)
    return None


def feature_id(feature):
    if not isinstance(feature, dict):
        return None
    v = feature.get("id")
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if _is_int(v):
        return str(v)
    return _ABSENT


def version_of(feature):
    props = feature.get("properties") if isinstance(feature, dict) else None
    if not isinstance(props, dict) or "updated" not in props:
        return 0
    return _as_long(props["updated"])


def flat_numbers(feature):
    """mag, time, updated and the three coordinates of a feature."""
    props = feature.get("properties") if isinstance(feature, dict) else None
    props = props if isinstance(props, dict) else {}
    geom = feature.get("geometry") if isinstance(feature, dict) else None
    coords = geom.get("coordinates") if isinstance(geom, dict) else None
    coords = coords if isinstance(coords, list) else []
    out = [_as_double(props.get("mag")), _as_long(props.get("time")), _as_long(props.get("updated"))]
    for i in range(3):
        out.append(_as_double(coords[i]) if i < len(coords) else None)
    return out


def capture(snapshots):
    """``(rejected poll ids, changes)`` of ``[(poll_id, body)]``; changes are
    ``(poll_id, pos, id, version, mag, time, updated, lon, lat, depth)``."""
    rejected, changes, last = [], [], {}
    for poll_id, body in sorted(snapshots, key=lambda s: s[0]):
        bad, feats = parse_body(body)
        if bad:
            rejected.append(poll_id)
            continue
        for pos, feature in enumerate(feats):
            fid = feature_id(feature)
            if fid is None or fid is _ABSENT:
                continue
            version = version_of(feature)
            if fid in last and last[fid] == version:
                continue
            if fid not in last and version is None:
                continue
            last[fid] = version
            changes.append((poll_id, pos, fid, version, *flat_numbers(feature)))
    return rejected, changes


def same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b
