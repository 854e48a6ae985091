"""Chat templates, compiled to Python closures.

The language is a small, safe part of the usual template syntax::

    {% for m in messages %}<|im_start|>{{ m.role | escape }}
    {% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}
    {% else %}{{ m.text | escape }}{% endif %}{% endfor %}

Expressions have strings, whole numbers, ``true``, ``false``, ``none``, names,
fields of mappings (``m.role``), ``==``, ``!=``, ``+``, ``not``, ``and``,
``or``, brackets and filters.  There are no calls, no Python attributes and no
imports, so a template can reach nothing but the values it is given.  A
template is parsed to a tree, expressions of constants are worked out once, and
each node becomes a closure.  What a ``generation`` block writes is marked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# A control string in a text gets one backslash more between < and |, which reading takes away again.
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """``text`` without ``<|``, reversibly."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_line(text: str) -> str:
    """As ``escape``, and in one line."""
    return escape(text.replace("%", "%25").replace("\n", "%0A"))


def unescape_line(text: str) -> str:
    return unescape(text).replace("%0A", "\n").replace("%25", "%")


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "escape_line": escape_line, "trim": str.strip}

Piece = tuple[str, bool]  # text, and whether it is generated
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:(\d+)|('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[.+|()]))")


class TemplateError(ValueError):
    """A template that isn't part of the language."""


class _Expression:
    """Parses one expression to ``('const', value)`` or ``('code', closure)``."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()
        self.at = 0

    def parse(self):
        node = self._binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at]!r}")
        return node

    def _next(self, *wanted: str) -> str | None:
        token = self.tokens[self.at] if self.at < len(self.tokens) else None
        if token is None or wanted and token not in wanted:
            return None
        self.at += 1
        return token

    _LEVELS = [{"or": lambda a, b: a or b}, {"and": lambda a, b: a and b},
               {"==": lambda a, b: a == b, "!=": lambda a, b: a != b}, {"+": lambda a, b: a + b}]

    def _binary(self, level: int):
        if level == len(self._LEVELS):
            return self._unary()
        left = self._binary(level + 1)
        while sign := self._next(*self._LEVELS[level]):
            left = self._apply(self._LEVELS[level][sign], left, self._binary(level + 1))
        return left

    def _unary(self):
        if self._next("not"):
            return self._apply(lambda a: not a, self._unary())
        node = self._value()
        while sign := self._next(".", "|"):
            name = self._next() or ""
            if sign == "|":
                if name not in FILTERS:
                    raise TemplateError(f"no filter {name!r}")
                node = self._apply(lambda v, f=FILTERS[name]: f(str(v)), node)
            else:
                node = self._apply(lambda v, key=name: v.get(key) if isinstance(v, dict) else None, node)
        return node

    def _value(self):
        token = self._next()
        if token == "(":
            node = self._binary(0)
            if not self._next(")"):
                raise TemplateError("a bracket isn't closed")
            return node
        if token is None or not (token[0].isalnum() or token[0] in "_'\""):
            raise TemplateError(f"a value is missing before {token!r}")
        constants = {"true": True, "false": False, "none": None}
        if token in constants:
            return "const", constants[token]
        if token[0] in "'\"":
            return "const", token[1:-1]
        return ("const", int(token)) if token.isdigit() else ("code", lambda names: names.get(token))

    @staticmethod
    def _apply(do: Callable, *parts):
        if all(kind == "const" for kind, _ in parts):
            return "const", do(*(value for _, value in parts))
        codes = [(lambda names, v=value: v) if kind == "const" else value for kind, value in parts]
        if len(codes) == 1:
            return "code", lambda names, a=codes[0]: do(a(names))
        return "code", lambda names, a=codes[0], b=codes[1]: do(a(names), b(names))


def _tree(source: str) -> list:
    """Nodes: ('text', s), ('write', e), ('for', name, e, body), ('if', [(e, body), ...]), ('generation', body)."""
    root: list = []
    stack: list[tuple[str, list]] = [("", root)]
    at = 0
    for tag in _TAG.finditer(source):
        stack[-1][1].append(("text", source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            stack[-1][1].append(("write", _Expression(tag[1]).parse()))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word in ("for", "if", "generation"):
            body: list = []
            if word == "for":
                loop = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.*)", rest, re.S)
                if not loop:
                    raise TemplateError(f"can't read the loop {rest!r}")
                stack[-1][1].append(("for", loop[1], _Expression(loop[2]).parse(), body))
            elif word == "if":
                stack[-1][1].append(("if", [(_Expression(rest).parse(), body)]))
            else:
                stack[-1][1].append(("generation", body))
            stack.append((word, body))
        elif word in ("elif", "else") and stack[-1][0] == "if":
            stack.pop()
            body = []
            stack[-1][1][-1][1].append((_Expression(rest).parse() if word == "elif" else ("const", True), body))
            stack.append(("if", body))
        elif word == f"end{stack[-1][0]}" and len(stack) > 1:
            stack.pop()
        else:
            raise TemplateError(f"unexpected {word!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]!r} isn't closed")
    root.append(("text", source[at:]))
    return root


def _folded(nodes: list) -> list:
    """Constant expressions as text, decided branches as their bodies, and neighbouring texts as one."""
    out: list = []
    for node in nodes:
        if node[0] == "write" and node[1][0] == "const":
            node = ("text", "" if node[1][1] is None else str(node[1][1]))
        if node[0] == "if":
            branches = []
            for test, body in node[1]:
                if test[0] == "code" or test[1]:
                    branches.append((test, _folded(body)))
                if test[0] == "const" and test[1]:
                    break
            more = branches[0][1] if branches and branches[0][0][0] == "const" else [("if", branches)] * bool(branches)
        elif node[0] in ("for", "generation"):
            more = [(*node[:-1], _folded(node[-1]))]
        else:
            more = [node]
        for x in more:
            if x[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + x[1])
            elif x != ("text", ""):
                out.append(x)
    return out


def _closure(nodes: list, generated: bool) -> Callable[[dict], Iterator[Piece]]:
    parts = []
    for kind, *rest in nodes:
        if kind == "text":
            parts.append(lambda names, piece=(rest[0], generated): (piece,))
        elif kind == "write":
            def write(names, value=rest[0][1]):
                text = value(names)
                return () if text is None else ((str(text), generated),)
            parts.append(write)
        elif kind == "generation":
            parts.append(_closure(rest[0], True))
        elif kind == "for":
            def loop(names, name=rest[0], items=rest[1], body=_closure(rest[2], generated)):
                values = items[1](names) if items[0] == "code" else items[1]
                for index, value in enumerate(values or ()):
                    yield from body(names | {name: value, "loop": {"index0": index, "first": index == 0}})
            parts.append(loop)
        else:
            def branch(names, branches=[(t, _closure(b, generated)) for t, b in rest[0]]):
                for (test, value), body in branches:
                    if value(names) if test == "code" else value:
                        return body(names)
                return ()
            parts.append(branch)

    def run(names: dict) -> Iterator[Piece]:
        for part in parts:
            yield from part(names)
    return run


def compile_template(source: str) -> Callable[[dict], Iterator[Piece]]:
    """A function from names to the pieces of the rendered text, in order."""
    return _closure(_folded(_tree(source)), False)
