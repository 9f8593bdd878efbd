"""JSON texts of equal values share a fingerprint, others do not."""

import json

from listingflow.functions.json_values import json_fingerprint, plain_json

SAME = [
    ["100", "1e2", "100.0", " 1.00E+2 ", "1000e-1"],
    ["0", "-0", "0.00", "0e9", "-0.0e-3"],
    ['{"a":1,"b":[2.50,"x"]}', '{ "b" : [25e-1, "\\u0078"], "a" : 1.0 }'],
    ['{"a":1,"a":2}', '{"a":1.0,"a":2e0}'],
    ["123456789012345678901234567890123456789012345678", "123456789012345678901234567890123456789012345678.0"],
    ["123456789012345678901234567890123456789012345679"],
    ["9007199254740993"], ["9007199254740992", "9007199254740992.0"],
    ["1e400", "10e399"], ["1e401"], ["1e99999999999999999999"],
    ['"1e2"'], ['"say \\"x\\": 1e2"'], ['{"a":2,"a":1}'], ['{"a":1}'], ['{"a":"1"}'], ["0.1", "1e-1"], ["-0.0000012", "-12e-7"], ["null"], ["[]"],
]


def test_equal_values_share_a_fingerprint(spark):
    rows = [(i, text) for i, some in enumerate(SAME) for text in some]
    df = spark.createDataFrame(rows, "value int, text string").repartition(3)
    prints = {}
    for r in df.select("value", "text", json_fingerprint(df["text"]).alias("fp")).collect():
        assert r["fp"] is not None, r["text"]
        assert prints.setdefault(r["value"], r["fp"]) == r["fp"], r["text"]
    assert len(set(prints.values())) == len(SAME)


def test_plain_json_keeps_ordinary_values():
    for value in ({"a": [1, 2.5, None, True, "x\n é"], "b": {"c": -7}}, [], "1e5", -0.125):
        assert json.loads(plain_json(json.dumps(value))) == value
