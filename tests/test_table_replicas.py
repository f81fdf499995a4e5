"""Replicas without declared columns, against plain Python and on changing columns."""

import json

import pytest

import model
from helpers import records
from kervan.functions import json as J


class Written(str):
    """A JSON number as written."""


def plain_replicas(folder):
    changes = {}
    for r in model.load(folder, "listing_changes"):
        try:
            doc = json.loads(r["value"] or "", parse_int=Written, parse_float=Written)
            p = doc["payload"]
            image = p["before"] if p["op"] == "d" else p["after"]
            numbers = [p["source"]["lsn"], image["id"]]
            if p["op"] in ("c", "u", "d", "r") and all(isinstance(n, Written) and n.lstrip("-").isdigit() for n in numbers):
                changes[r["topic"], int(numbers[0])] = (p["op"], int(numbers[1]), image)
        except (ValueError, KeyError, TypeError):
            continue
    rows = {}
    for (topic, _), (op, key, image) in sorted(changes.items()):
        if op == "d":
            rows.pop((topic, key), None)
        elif op != "u" or (topic, key) in rows:
            rows[topic, key] = image
    return {(*k, f): str(v) if isinstance(v, str) else json.dumps(v) for k, image in rows.items() for f, v in image.items() if v is not None}


def test_numbers_keep_their_text(spark):
    text = json.dumps({"t": "é \\ \" 1.5, -2" * 4000, "s": "3.0"})[:-1] + ', "n": [1e3, -0, 12.50, 7]}'
    doc = spark.createDataFrame([(text,)], "value string").select(J.parse_as_written("value").cast("string")).first()[0]
    assert json.loads(doc) == json.loads(text) | {"n": ["1e3", "-0", "12.50", "7"]}
