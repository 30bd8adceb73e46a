"""Chat templates: compile a small template language to Python closures and render conversations.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in xs %}``,
``{% if test %} ... {% else %} ... {% endif %}`` and ``{% generation %} ...
{% endgeneration %}``, which marks what a model is to learn.  Expressions know
names, ``.field`` of a mapping, quoted strings, ``==``, ``!=``, ``not``,
``and``, ``or``, ``+`` and the filter ``| escape``.  There are no calls and no
attributes of Python objects, so a template can't reach beyond its variables.

Compiling parses the template into a tree, folds whatever is constant and joins
neighbouring texts, and turns each node into a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks every turn.  Texts can't forge a mark, because escaping parts each ``<|`` in them.
TEMPLATE = ("{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|says|>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Part every ``<|`` by a backslash and double the backslashes there are."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class TemplateError(ValueError):
    """The template isn't well formed or uses what the language lacks."""


class Node(NamedTuple):
    """A node of the tree: ``const``, ``name``, ``field``, ``not``, ``and``, ``or``, ``==``, ``!=``, ``+``,
    ``escape``, or a statement: ``text``, ``for``, ``if``, ``generation``."""

    kind: str
    parts: tuple


_TOKEN = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[.+|()]))""")


class _Expression:
    """Recursive descent over one expression, loosest binding first."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))
        self.at = 0

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[self.at]
        if kind != "string" and value in values:
            self.at += 1
            return value
        return None

    def parse(self) -> Node:
        node = self.either()
        if self.tokens[self.at][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def _chain(self, below: Callable[[], Node], *signs: str) -> Node:
        node = below()
        while sign := self.take(*signs):
            node = Node(sign, (node, below()))
        return node

    def either(self) -> Node:
        return self._chain(self.both, "or")

    def both(self) -> Node:
        return self._chain(self.negated, "and")

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self._chain(self.joined, "==", "!=")

    def joined(self) -> Node:
        return self._chain(self.filtered, "+")

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            if not self.take("escape"):
                raise TemplateError("the only filter is escape")
            node = Node("escape", (node,))
        return node

    def value(self) -> Node:
        kind, value = self.tokens[self.at]
        self.at += 1
        if kind == "string":
            return Node("const", (value[1:-1],))
        if value == "(":
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
            return node
        if kind != "name":
            raise TemplateError(f"expected a value, not {value!r}")
        node = Node("name", (value,))
        while self.take("."):
            kind, value = self.tokens[self.at]
            if kind != "name":
                raise TemplateError("expected a field after the dot")
            self.at += 1
            node = Node("field", (node, value))
        return node


_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_FOR = re.compile(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", re.S)


def parse(template: str) -> list[Node]:
    """The statements of a template as a tree."""
    body: list[Node] = []
    open_blocks: list[tuple[str, list[Node], tuple]] = []  # kind, the body around it, what it has so far
    at = 0
    for m in [*_TAGS.finditer(template), None]:
        body.append(Node("text", (Node("const", (template[at:m.start() if m else len(template)],)),)))
        if m is None:
            break
        at = m.end()
        if m[1] is not None:
            body.append(Node("text", (_Expression(m[1]).parse(),)))
            continue
        tag = m[2].strip()
        if loop := _FOR.fullmatch(tag):
            open_blocks.append(("for", body, (loop[1], _Expression(loop[2]).parse())))
        elif re.match(r"if\b", tag):
            open_blocks.append(("if", body, (_Expression(tag[2:]).parse(),)))
        elif tag == "generation":
            open_blocks.append(("generation", body, ()))
        elif tag == "else" and open_blocks and open_blocks[-1][0] == "if" and len(open_blocks[-1][2]) == 1:
            kind, around, parts = open_blocks.pop()
            open_blocks.append((kind, around, (*parts, body)))
        elif open_blocks and tag == "end" + open_blocks[-1][0]:
            kind, around, parts = open_blocks.pop()
            parts = (*parts, body) if kind != "if" or len(parts) == 2 else (*parts, body, [])
            around.append(Node(kind, parts))
            body = around
            continue
        else:
            raise TemplateError(f"unexpected {{% {tag} %}}")
        body = []
    if open_blocks:
        raise TemplateError(f"{open_blocks[-1][0]} isn't closed")
    return body


_OPERATIONS = {"not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
               "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: f"{a}{b}",
               "escape": lambda a: escape(str(a))}


def folded(node: Node) -> Node:
    """The expression with constant parts worked out."""
    if node.kind not in _OPERATIONS:
        return node
    parts = tuple(map(folded, node.parts))
    if all(p.kind == "const" for p in parts):
        return Node("const", (_OPERATIONS[node.kind](*(p.parts[0] for p in parts)),))
    return Node(node.kind, parts)


def folded_body(body: list[Node]) -> list[Node]:
    """The statements with constants folded, decided branches taken and neighbouring texts joined."""
    out: list[Node] = []
    for node in body:
        if node.kind == "text":
            new = [Node("text", (folded(node.parts[0]),))]
        elif node.kind == "if":
            test, yes, no = folded(node.parts[0]), folded_body(node.parts[1]), folded_body(node.parts[2])
            new = (yes if test.parts[0] else no) if test.kind == "const" else [Node("if", (test, yes, no))]
        else:
            new = [Node(node.kind, (*node.parts[:-1], folded_body(node.parts[-1])))]
        for x in new:
            constant = x.kind == "text" and x.parts[0].kind == "const"
            if constant and out and out[-1].kind == "text" and out[-1].parts[0].kind == "const":
                x = Node("text", (Node("const", (f"{out.pop().parts[0].parts[0]}{x.parts[0].parts[0]}",)),))
            if not (constant and x.parts[0].parts[0] == ""):
                out.append(x)
    return out


def _expression(node: Node) -> Callable[[dict], object]:
    if node.kind == "const":
        value = node.parts[0]
        return lambda scope: value
    if node.kind == "name":
        name = node.parts[0]
        return lambda scope: scope.get(name, "")
    if node.kind == "field":
        of, field = _expression(node.parts[0]), node.parts[1]

        def get(scope: dict) -> object:
            value = of(scope)
            return value.get(field, "") if isinstance(value, dict) else ""
        return get
    operation, parts = _OPERATIONS[node.kind], [_expression(p) for p in node.parts]
    if len(parts) == 1:
        return lambda scope: operation(parts[0](scope))
    return lambda scope: operation(parts[0](scope), parts[1](scope))


class _Output:
    """What has been rendered, how long it is, and the spans to learn."""

    def __init__(self):
        self.texts, self.length, self.spans = [], 0, []

    def add(self, text: str) -> None:
        self.texts.append(text)
        self.length += len(text)


def _body(body: list[Node]) -> Callable[[dict, _Output], None]:
    steps = [_statement(node) for node in body]

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def _statement(node: Node) -> Callable[[dict, _Output], None]:
    if node.kind == "text":
        value = _expression(node.parts[0])
        return lambda scope, out: out.add(str(value(scope)))
    if node.kind == "if":
        test, yes, no = _expression(node.parts[0]), _body(node.parts[1]), _body(node.parts[2])
        return lambda scope, out: (yes if test(scope) else no)(scope, out)
    inner = _body(node.parts[-1])
    if node.kind == "for":
        name, items = node.parts[0], _expression(node.parts[1])

        def loop(scope: dict, out: _Output) -> None:
            for item in items(scope) or ():
                inner(scope | {name: item}, out)
        return loop

    def marked(scope: dict, out: _Output) -> None:
        start = out.length
        inner(scope, out)
        out.spans.append((start, out.length))
    return marked


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders its keyword arguments to a text and the spans (code points) to learn."""
    run = _body(folded_body(parse(template)))

    def render(**variables: object) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(variables, out)
        return "".join(out.texts), out.spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted by :data:`TEMPLATE`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, its ``formatted`` text and the ``learn`` spans in it.

    ``turns`` has conv_id, turn, role and text.  Turns follow by ``turn``, then
    role and text; repeated rows stay, nulls count as empty and come first.
    Conversations without an id are one.
    """
    compile_template(template)  # a faulty template fails here and not in a task

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered = compile_template(template)
        for batch in batches:
            made = [rendered(turns=[{"role": t["role"] or "", "text": t["text"] or ""} for t in rows])
                    for rows in batch.column(1).to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in made], pa.string()), spans],
                                             ["conv_id", "formatted", "learn"])

    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(render, "conv_id long, formatted string, learn array<struct<start:int,end:int>>")
