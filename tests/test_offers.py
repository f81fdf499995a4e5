"""Offer-file parsing and gapless numbering across many partitions."""

import json

from kervan.plans import offers
from kervan.sources.offers import parse_offer_lines


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "line_no bigint, line string")


def test_parse_flags_bad_lines(spark):
    # Lines made up for the test.
    texts = ['  {"id": 1, "product": "a", "price": 5, "kdv": 0.1}  ', "", '{"id": 2, "pro', '{"id": "x"}',
             '{"product": "b", "kdv": null, "extra": true}', "[1]"]
    got = {r.line_no: (r.bad, r.id, r.product, r.kdv) for r in parse_offer_lines(lines(spark, texts)).collect()}
    assert got == {1: (False, 1, "a", 0.1), 2: (True, None, None, None), 3: (True, None, None, None),
                   4: (True, None, None, None), 5: (False, None, "b", None), 6: (True, None, None, None)}


def test_numbering_is_gapless_in_line_order(spark):
    texts = [json.dumps({"id": 0, "product": f"p{i}"}) if i % 7 else "junk" for i in range(5000)]
    df = lines(spark, texts).repartition(13)
    n = offers.numbered_offers(df).select("line_no", "seq").collect()
    ordered = sorted(n)
    assert [s for _, s in ordered] == list(range(len(ordered)))
    assert len(ordered) == sum(1 for i in range(5000) if i % 7)
