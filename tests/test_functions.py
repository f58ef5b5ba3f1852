import hashlib
import json

from pyspark.sql import functions as F

from codeloom.functions import events as E
from codeloom.functions import hashing as H


def _py_normalize(t):
    return "\n".join(line.rstrip() for line in t.strip().splitlines())


def test_normalize_and_line_count_match_python(spark):
    # Odd whitespace made up for the test: CRLF, VT, FF, U+001C, NBSP, U+2028, trailing blanks.
    texts = ["  a  \r\n\x0bb \t\n\n c\x1c  ", "", "x\n", "x\r\ny", " lead mid\x0cend  ", "\n\n\n", "no break"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", H.normalize_text("t").alias("n"), H.line_count("t").alias("c")).collect()
    for r in rows:
        assert r.n == _py_normalize(r.t)
        assert r.c == (len(r.t.splitlines()) or 1)


def test_stable_hash_and_canonical_json(spark):
    df = spark.createDataFrame([("r", "p", {"name": "größe", "role": "definition"})], "a string, b string, m map<string,string>")
    got = df.select(H.stable_hash("a", "b").alias("h"), H.canonical_properties_json("m").alias("j")).first()
    assert got.h == hashlib.sha1(b"r\0p\0").hexdigest()
    assert got.j == json.dumps({"name": "größe", "role": "definition"}, sort_keys=True)


def test_json_escape_matches_python(spark):
    strs = ["abc", 'q"uo\\te', "é", "日本", "😀x", "tab\tnl\n\x01\x7f", ""]
    df = spark.createDataFrame([(s,) for s in strs], "s string")
    got = [r[0] for r in df.select(H.json_escape_string("s")).collect()]
    assert got == [json.dumps(s) for s in strs]


def test_event_time_spellings(spark):
    vals = ["2026-01-02T03:04:05.123456Z", "2026-01-02 03:04:05", "2026-01-02T03:04:05+00:00",
            "2026-01-02T03:04:05+02:00", "2026-13-02T03:04:05Z", "junk", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(E.parse_event_time("s")).collect()]
    assert [g is not None for g in got] == [True, True, True, False, False, False, False]


def test_typed_fields_and_reasons(spark):
    # Made-up log values: a good node, mistyped fields, non-objects and an unknown topic.
    rows = [
        ("cpg.nodes", '{"repo":"r","file_path":"p","element_id":"e","schema_version":1}'),
        ("cpg.nodes", '{"repo":"r","file_path":"p","element_id":7}'),
        ("cpg.nodes", "null"),
        ("cpg.nodes", '{"repo":"r"'),
        ("cpg.debug", '{"repo":"r","file_path":"p"}'),
        ("source.metadata", '{"repo":"r","file_path":"p","line_count":"5"}'),
    ]
    df = E.with_variant(spark.createDataFrame(rows, "topic string, value string"))
    got = df.select(E.reject_reason().alias("r"), E.json_int("$.line_count").alias("lc")).collect()
    assert [g.r for g in got] == [None, "missing_field", "not_json_object", "not_json_object", "unknown_topic", None]
    assert got[5].lc is None
