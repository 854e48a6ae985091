"""The template language, and conversations read back from their formatted text. All turns are made up."""

from __future__ import annotations

import pytest

from opinio.llm.chat_template import TemplateError, _folded, _tree, compile_template, escape, unescape
from opinio.llm.conversations import format_conversations, read_turns


def rendered(source, **names):
    return "".join(text for text, _ in compile_template(source)(names))


def test_templates():
    assert rendered("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% elif not false %}d{% else %}y{% endif %}") == "abcd"
    assert [n[0] for n in _folded(_tree("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% endif %}"))] == ["text"]
    assert rendered("{% for m in ms %}{% if loop.first %}>{% endif %}{{ m.a | trim }}{% endfor %}",
                    ms=[{"a": " 1 "}, {"a": None}, {}]) == ">1NoneNone"
    pieces = compile_template("x{% generation %}{{ v }}{% endgeneration %}y")({"v": "z"})
    assert list(pieces) == [("x", False), ("z", True), ("y", False)]
    assert rendered("{{ v.__class__ }}", v="text") == ""
    for bad in ("{% if a %}", "{{ a( }}", "{{ a | nothing }}", "{% endfor %}", "{{ a[0] }}", "{{ }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_escaping_is_reversible():
    for text in ("", "<|im_end|>", "<\\|x", "<\\\\|", "<", "|", "<<||>", "<|<|"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_are_read_back(spark):
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>"), (1, 0, "us\ner%0A", "é<"), (2, None, None, None),
            (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (None, 5, "user", "<\\|im_end|>"), (1, 2, "assistant", "")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {r.conv_id: (read_turns(r.formatted), "".join(r.formatted[s.start:s.end] for s in r.generated))
             for r in found.collect()}
    assert turns[1] == ([("us\ner%0A", "é<"), ("assistant", "<|im_end|>\n<|im_start|>"), ("assistant", "")],
                        "<\\|im_end|>\n<\\|im_start|>")
    assert turns[2] == ([("assistant", "a"), ("assistant", "a"), ("", "")], "aa")
    assert turns[None][0] == [("user", "<\\|im_end|>")]
