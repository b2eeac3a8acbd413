"""Plain-Python restatement of the message and cleaning rules, to check the Spark jobs."""

import json
import math
import re

from flowlake.functions.text import normalize_name
from flowlake.specs import CIC, UNSW

DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
SPECS = {UNSW.topic: UNSW, CIC.topic: CIC}


def num(v):
    if v is None:
        return 0.0
    t = v.strip(" ")
    if not DECIMAL.match(t):
        return 0.0
    x = float(t)
    return x if math.isfinite(x) else 0.0


def binary_label(rule, v):
    t = None if v is None else v.strip(" ")
    if rule == "numeric_zero":
        return 0 if t is not None and DECIMAL.match(t) and float(t) == 0 else 1
    return 0 if t is not None and t.lower() == "benign" else 1


def attack_family(rule, label, cat):
    if rule == "numeric_zero":
        f = None if cat is None else cat.strip(" ")
        return "Normal" if not f else f
    t = None if label is None else label.strip(" ")
    if t is None:
        return None
    return "Normal" if t.lower() == "benign" else t


def decode(value: bytes):
    """Members of a JSON object value as text, or None when not landable."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"), parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {k: (v if v is None or isinstance(v, str) else json.dumps(v)) for k, v in obj.items()}


def lake_names(fields, spec):
    if not spec.normalize_names:
        return dict(fields)
    return {(k if k.startswith("_") else normalize_name(k)): v for k, v in fields.items()}


def clean(fields, spec):
    f = lake_names(fields, spec)
    m = {k: num(f.get(spec.measures[k])) for k in spec.measures}
    if spec.duration_unit_s != 1.0:
        m["flow_duration"] = m["flow_duration"] / round(1 / spec.duration_unit_s)
    d, fb, bb, fp, bp = (m[k] for k in ("flow_duration", "fwd_bytes", "bwd_bytes", "fwd_pkts", "bwd_pkts"))
    return (
        d, fb, bb, fp, bp, fb + bb,
        (fp + bp) / d if d > 0 else 0.0, (fb + bb) / d if d > 0 else 0.0, bp / fp if fp > 0 else 0.0,
        binary_label(spec.label_rule, f.get(spec.label_col)),
        attack_family(spec.label_rule, f.get(spec.label_col), f.get(spec.category_col) if spec.category_col else None),
        spec.source_dataset,
    )


def payload_key(fields):
    skip = {"_dataset", "_source_file", "_ingest_ts", "_note"}
    return tuple(sorted((k, v) for k, v in fields.items() if k not in skip))
