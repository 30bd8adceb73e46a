"""All chat turns here are made up for the tests."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import chat_templates as chat

TEXT = st.text(st.sampled_from("<|>\\n turn end says é🙂\n"), max_size=40)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXT), TEXT)))
def test_turns_and_learned_spans_survive_a_round_trip(turns):
    text, spans = chat.compile_template(chat.TEMPLATE)(turns=[{"role": r, "text": t} for r, t in turns])
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_language():
    render = chat.compile_template("{% if 'a' == 'a' and not x %}A{{ 'b' + \"c\" }}{% else %}no{% endif %}"
                                   "{% for i in xs %}{{ i.k }}{% if i.k != 'q' or (x) %}.{% endif %}{% endfor %}{{ y.z.w }}")
    assert render(xs=[{"k": "p"}, {"k": "q"}]) == ("Abcp.q", []) and render(x="1") == ("no", [])


def test_constants_are_folded():
    body = chat.folded_body(chat.parse("a{{ 'b' + 'c' }}{% if 'x' != 'x' %}never{% endif %}d{{ n }}"))
    assert [n.parts[0] for n in body] == [chat.Node("const", ("abcd",)), chat.Node("name", ("n",))]


@pytest.mark.parametrize("bad", ["{{ f() }}", "{{ a['b'] }}", "{% for x in y %}", "{% endif %}", "{{ x | upper }}",
                                 "{{ }}", "{% import os %}", "{% if a %}{% else %}{% else %}{% endif %}", "{{ 1 }}"])
def test_anything_else_is_refused(bad):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(bad)


def test_attributes_of_objects_are_out_of_reach():
    assert chat.compile_template("{{ x.__class__ }}{{ x.upper }}")(x="s") == ("", [])


def test_table(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (2, None, None, None, 0), (None, 0, "user", "x", 0),
            (1, 1, "assistant", "b", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert chat.read_turns(got[1].formatted) == [("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert chat.read_turns(got[2].formatted) == [("", "")] and len(got[1].learn) == 2 and len(got) == 3
    assert chat.format_conversations(turns.limit(0)).count() == 0
