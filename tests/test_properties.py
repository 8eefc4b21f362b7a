"""Property tests: generated bodies and names, checked in one Spark job per example."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import auth as A
from shopflow.operators import orders as O
from shopflow.schemas import BODIES

import python_model as R
from shop_key import TEST_KEY

TS = dt.datetime(2026, 3, 2, 12, 30, 45, 123456)

scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2 ** 63), 2 ** 63 - 1), st.text(max_size=12))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                        st.dictionaries(st.text(max_size=5), inner, max_size=3)),
                      max_leaves=6)
bodies_with_user = st.dictionaries(st.sampled_from(["user", "User", "product", "price", "qty"]), values, max_size=4)


@st.composite
def body_texts(draw):
    obj = draw(st.one_of(bodies_with_user, values))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()),
                      separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    mutation = draw(st.sampled_from(["none", "none", "pad", "truncate", "trail", "quotes", "dup"]))
    if mutation == "pad":
        text = " \n" + text + " \t"
    elif mutation == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif mutation == "trail":
        text = text + draw(st.sampled_from(["x", "}", "]", " 1", ",{}"]))
    elif mutation == "quotes":
        text = text.replace('"', "'")
    elif mutation == "dup" and text.startswith("{") and text != "{}":
        text = '{"user": "first", ' + text[1:]
    return text


settings.register_profile("spark", max_examples=15, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
settings.load_profile("spark")


@given(st.lists(body_texts(), min_size=1, max_size=60))
def test_validation_matches_python_json(spark, texts):
    df = spark.createDataFrame([(i, TS, t) for i, t in enumerate(texts)], BODIES)
    got = {r.request_id: (r.status, r.user) for r in O.order_request_validate(df).collect()}
    for i, text in enumerate(texts):
        status, user = R.validate(text)
        assert got[i][0] == status, text
        if status == 200 and isinstance(json.loads(text)["user"], (list, dict)):
            # Containers: same value and key order; the escaping style is open.
            assert json.loads(got[i][1], object_pairs_hook=list) == json.loads(user, object_pairs_hook=list), text
        else:
            assert got[i][1] == user, text


@given(st.lists(st.text(max_size=120), min_size=1, max_size=40))
def test_signed_tokens_verify_and_decode(spark, names):
    # The names and key are made up for this test.
    texts = [json.dumps({"username": n, "password": "pw"}) for n in names]
    df = spark.createDataFrame([(i, TS, t) for i, t in enumerate(texts)], BODIES)
    rows = A.token_sign(df, TEST_KEY).collect()
    assert len(rows) == len(names)
    for r in rows:
        reason, user = R.token_reason(r.access_token, TS, TEST_KEY)
        assert (reason, user) == ("valid", names[r.request_id])
        after = R.token_reason(r.access_token, TS + dt.timedelta(hours=1), TEST_KEY)[0]
        assert after == "expired"
