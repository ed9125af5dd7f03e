from pyspark.sql import functions as F

from matchflow.functions.json import body_reason, canonical, is_json_object


def test_only_strict_json_objects(spark):
    texts = [('{"a": 1}', True), ("{'a': 1}", False), ('{"a": NaN}', False), ("[1]", False), ("", False),
             ('{"a":1} more', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}}', False),
             ('\n{"a":\n[1]}\n', True)]
    got = spark.createDataFrame(texts, "body string, ok boolean").select(is_json_object(F.col("body")), "ok").collect()
    assert all(found == ok for found, ok in got)


def test_reasons_of_unusable_texts(spark):
    texts = [("1}", "not_json"), ('1,"x":2', "not_json"), ('{"a":1} more', "not_json"), ("[1]", "not_object"),
             ("3", "not_object"), (" ", "empty"), ('{"a":1}', None)]
    got = spark.createDataFrame(texts, "body string, reason string").select(body_reason("body"), "reason").collect()
    assert all(found == reason for found, reason in got), got


def test_one_value_in_several_spellings(spark):
    same = ['{"a": 1, "b": [100, 2.5], "c": "1.0, \\"2.0\\""}', '{"b":[1e2,25e-1],"a":1e0,"c":"1.0, \\u00222.0\\""}',
            '{"c": "1.0, \\"2.0\\"", "a": 1.0, "b": [100.0, 2.50]}']
    other = ['{"a": 1, "b": [2.5, 100], "c": "1.0, \\"2.0\\""}', '{"a": 1, "b": [100, 2.5], "c": "1, \\"2\\""}', '{"a": 10, "b": [100, 2.5]}']
    rows = spark.createDataFrame([(x,) for x in same + other], "body string").select(canonical("body")).collect()
    assert len(set(rows[:3])) == 1 and len(set(rows)) == 4
