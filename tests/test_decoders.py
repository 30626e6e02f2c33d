"""Decoding ranking and story bodies. All bodies here are made up for the test."""

import pytest

from feedrelay.sources.snapshots import with_decoded_body
from feedrelay.sources.stories import with_decoded_story


@pytest.mark.parametrize(
    "body, ids",
    [
        ("[1,2,3]", [1, 2, 3]),
        (" [ 4 ,\n 5 ] ", [4, 5]),
        ("[]", []),
        ("null", []),
        ("[-9223372036854775808]", [-9223372036854775808]),
        ("[7,7]", [7, 7]),
        ('[1,"a"]', None),
        ('[1,"2"]', None),
        ("[1.0]", None),
        ("[1e2]", None),
        ("[99999999999999999999]", None),
        ("[1,null]", None),
        ("[[1]]", None),
        ("{}", None),
        ("[1,2", None),
        ("[1,2] x", None),
        ("[1][2]", None),
        ("[1,2]]", None),
        ("null x", None),
        ("", None),
        ("NULL", None),
        (None, None),
    ],
)
def test_snapshot_bodies(spark, body, ids):
    row = with_decoded_body(spark.createDataFrame([(body,)], "body string")).first()
    assert row["valid"] == (ids is not None)
    assert row["ids"] == ids
    assert (row["reason"] is None) == (ids is not None)


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"id":1,"title":"a","type":"job"}', dict(title="a", type="job", author="", score=0, kids=[])),
        ('{"id":1,"Title":"T","BY":"x"}', dict(title="T", author="x")),
        ('{"id":1,"title":"a","title":"b"}', dict(title="b")),
        ('{"id":1,"title":"a","Title":"b"}', dict(title="b")),
        ('{"id":1,"kids":[3,4],"score":5,"descendants":2,"time":9}', dict(kids=[3, 4], score=5, n_comments=2, created_s=9)),
        ('{"id":1,"url":"","dead":true,"text":{"x":[1,{"y":2}]}}', dict(url="")),
        ('{"id":1,"title":null,"kids":null}', dict(title="", kids=[])),
        ('{"id":1,"title":"  é\\u00e9\\t "}', dict(title="  éé\t ")),
        ('{"id":1} ', dict()),
        ('{"id":"1"}', None),
        ('{"id":1,"score":12.0}', None),
        ('{"id":1,"title":5}', None),
        ('{"id":1,"kids":[1,"a"]}', None),
        ('{"id":1,"kids":[1,null]}', None),
        ("{'id':1}", None),
        ('{"id":', None),
        ('{"id":1} x', None),
        ('{"id":1}{"id":2}', None),
        ('{"id":1},{"id":1}', None),
        ('{"id":1},"x":2', None),
        ('{"id":1}]', None),
        ('{"id":1},{}]', None),
        ('{"id":1},{}] junk', None),
        ('{"id":1,"score":99999999999999999999}', None),
        ('{"id":1,"kids":[99999999999999999999]}', None),
        ('{"id":1,"kids":[1,,2]}', None),
        ('{"id":1,"score":012}', None),
        ('{"id":1,"score":1,}', None),
        ('{"id":1,"score":-5,"kids":[]}', dict(score=-5, kids=[])),
        ('{"id":"1","id":1}', dict()),
        ('{"id":1,"id":"1"}', None),
        ('{"id":1,"score":9223372036854775807}', dict(score=9223372036854775807)),
        ('{"id":1,"text":"' + "long \\\\ text " * 20_000 + '"}', dict()),
        ('{"id":1' + ',"x":1' * 5_000 + "}", dict()),
        ("", None),
        ("null", None),
        ("{}", None),
        ("[1]", None),
        ('{"id":2}', None),
        ('{"id":0}', None),
        (None, None),
    ],
)
def test_story_bodies(spark, body, expected):
    df = spark.createDataFrame([(1, body)], "item_id bigint, body string")
    row = with_decoded_story(df).first()
    assert row["valid"] == (expected is not None), row["reason"]
    if expected is not None:
        for key, value in expected.items():
            assert row[key] == value
    else:
        assert row["reason"]
