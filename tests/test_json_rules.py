"""JSON bodies and objects that break the usual form, and HTML lists without end tags."""

import base64

from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.functions.htmltree import parse
from jobforge.functions.jsonfields import parse_object, pick_first
from jobforge.functions.urls import job_url_from
from jobforge.operators.jsonwalk import nested_objects
from jobforge.sources.captures import api_responses, decoded_text, is_one_json_value


def test_body_is_exactly_one_json_value(spark):
    texts = {'{"a":1}': True, '{"a":1,"a":2}': True, " [1] ": True, "3": True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, "1,2": False, "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", is_one_json_value(F.col("text")).alias("one"))
    assert {r["text"]: r["one"] for r in rows.collect()} == texts


def test_last_of_repeated_keys_counts_at_any_depth(spark):
    texts = ['{"a":1,"a":"x"}', '{"b":{"c":1,"c":2}}', "{'a':1}"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_object(F.col("text")).alias("o"))
    found = {r["text"]: r["o"] for r in rows.collect()}
    assert (found[texts[0]]["s"], found[texts[0]]["k"]) == ({"a": "x"}, {"a": '"'})
    assert found[texts[1]]["k"] == {"b": "{"}
    assert not found[texts[2]]["s"]


def test_job_url_takes_any_present_link_or_id(spark):
    cases = {'{"l":false,"i":7}': "false", '{"l":0}': "0", '{"i":false}': "p/false.shtml", '{"i":{}}': "p/{}.shtml", '{"i":0}': None, '{"i":"0"}': "p/0.shtml", '{"l":"","i":5}': "p/5.shtml"}
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", parse_object(F.col("text")).alias("o"))
    url = job_url_from(pick_first(F.col("o"), ["l"]), pick_first(F.col("o"), ["i"]), "p/")
    assert {r["text"]: r["url"] for r in rows.select("text", url.alias("url")).collect()} == cases


def test_list_items_without_end_tags_are_siblings():
    tree = parse("<ul><li>a<ul><li>inner<li>two</ul><li>b<p>x<p>y<li>c</ul>")
    outer = next(n for n in tree.iter() if n.tag == "ul")
    assert [c.tag for c in outer.children] == ["li", "li", "li"]
    assert [c.tag for c in outer.children[1].children if not isinstance(c, str)] == ["p", "p"]


def test_walk_over_repeated_and_escaped_keys():
    text = r'{"a":{"x":1},"b":[{"y":"}{\""},[{"z":1.50}],3],"\u0061":{"w":[]},"c":{"v":{}},"c":7}'
    assert list(nested_objects(text)) == [text, '{"z":1.50}', r'{"y":"}{\""}', '{"w":[]}']
    assert list(nested_objects('[{},"{}",[]]')) == ["{}"] and not list(nested_objects('"{}"')) and not list(nested_objects(""))


def test_bodies_keep_their_own_replacement_characters(spark):
    cases = {  # made-up bytes: valid text, and sequences that are no UTF-8
        b"\xef\xbf\xbda": "\ufffda", b"a\xff\xfeb": "ab", b"\xe4\xef\xbf\xbd\xe4": "\ufffd", b"\xef\xb7\x90\xef\xb7\x92\xef\xb7\x91": "\ufdd0\ufdd2\ufdd1",
        "职位".encode(): "职位", b"": "",
    }
    rows = spark.createDataFrame([(base64.b64encode(raw).decode(), text) for raw, text in cases.items()], "body string, text string")
    found = rows.select("text", decoded_text(F.col("body"), F.lit(True)).alias("found")).collect()
    assert [r["found"] for r in found] == [r["text"] for r in found]


def test_of_repeated_responses_one_stays(spark, tmp_path, monkeypatch):
    def event(seq, body):
        return (None, None, 1, seq, None, S.RESPONSE_METHOD, f"https://x{S.A_SEARCH_API}", 200, None, "r", body, False)

    events = [event(1, "one"), event(2, "two"), event(1, "one"), event(3, None), event(1, "one"), event(2, "two")]
    spark.createDataFrame(events, S.CAPTURES).repartition(3).write.parquet(str(tmp_path / "log"))
    log = spark.read.schema(S.CAPTURES).parquet(str(tmp_path / "log"))
    for sent in (500_000, 0):
        monkeypatch.setattr("jobforge.sources.captures.SENT_PLACES", sent)
        assert sorted((r["seq"], r["body"]) for r in api_responses(log).collect()) == [(1, "one"), (2, "two"), (3, None)]
    plan = api_responses(log.filter("seq = 3"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
