"""A small, sandboxed template language for chat formats.

A template is parsed into a syntax tree, constants are folded, and the tree is compiled
into Python closures that yield the output piece by piece.  Expressions can only read the
given variables and apply the filters handed to `compile_template`; there are no calls,
attribute lookups or imports.

    {{ expr }}                                  output
    {% for x in name %} ... {% endfor %}        loop over an iterable variable
    {% if expr %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}    output that a model should learn to write

Expressions: string literals, names, `x.field`, `a + b`, `a == b`, `a != b` and
`value | filter`, which binds tightest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

Piece = tuple[str, bool]  # text, and whether it is under a generation marker
Scope = dict[str, object]
Filters = Mapping[str, Callable[[str], str]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|==|!=|[A-Za-z_]\w*|[.+|])""")
_ESCAPES = {"n": "\n", "t": "\t"}


@dataclass
class Const:
    value: str | bool


@dataclass
class Name:
    name: str
    fields: list[str] = field(default_factory=list)


@dataclass
class Filter:
    value: Expr
    name: str


@dataclass
class Binary:
    op: str
    left: Expr
    right: Expr


Expr = Const | Name | Filter | Binary


@dataclass
class Output:
    value: Expr


@dataclass
class For:
    name: str
    items: str
    body: list[Node]


@dataclass
class If:
    test: Expr
    then: list[Node]
    other: list[Node]


@dataclass
class Generation:
    body: list[Node]


Node = Output | For | If | Generation


class _Expression:
    def __init__(self, text: str):
        self.tokens: list[str] = []
        at = 0
        while text[at:].strip():
            found = _TOKEN.match(text, at)
            if not found:
                raise ValueError(f"cannot read {text[at:]!r} in a template")
            self.tokens.append(found[1])
            at = found.end()

    def _take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def parse(self) -> Expr:
        value = self.comparison()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0]!r} in a template")
        return value

    def comparison(self) -> Expr:
        left = self.sum()
        while op := self._take("==", "!="):
            left = Binary(op, left, self.sum())
        return left

    def sum(self) -> Expr:
        left = self.filtered()
        while self._take("+"):
            left = Binary("+", left, self.filtered())
        return left

    def filtered(self) -> Expr:
        value = self.value()
        while self._take("|"):
            value = Filter(value, self.word())
        return value

    def word(self) -> str:
        if not self.tokens or not self.tokens[0].isidentifier():
            raise ValueError("a name is missing in a template")
        return self.tokens.pop(0)

    def value(self) -> Expr:
        if self.tokens and self.tokens[0][0] in "'\"":
            text = self.tokens.pop(0)[1:-1]
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text, flags=re.S))
        name = Name(self.word())
        while self._take("."):
            name.fields.append(self.word())
        return name


def parse(template: str) -> list[Node]:
    """Syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(template):
        parts += [("text", template[at : tag.start()])] * (tag.start() > at)
        parts.append(("output", tag[1]) if tag[1] is not None else ("block", tag[2].strip()))
        at = tag.end()
    parts += [("text", template[at:])] * (at < len(template))
    nodes, end = _parse_block(parts, ())
    assert end is None
    return nodes


def _parse_block(parts: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[list[Node], str | None]:
    nodes: list[Node] = []
    while parts:
        kind, text = parts.pop(0)
        if kind == "text":
            nodes.append(Output(Const(text)))
        elif kind == "output":
            nodes.append(Output(_Expression(text).parse()))
        elif text in ends:
            return nodes, text
        elif loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(\w+)", text):
            nodes.append(For(loop[1], loop[2], _parse_block(parts, ("endfor",))[0]))
        elif text.startswith("if "):
            then, end = _parse_block(parts, ("else", "endif"))
            other = _parse_block(parts, ("endif",))[0] if end == "else" else []
            nodes.append(If(_Expression(text[3:]).parse(), then, other))
        elif text == "generation":
            nodes.append(Generation(_parse_block(parts, ("endgeneration",))[0]))
        else:
            raise ValueError(f"unknown or misplaced block {text!r} in a template")
    if ends:
        raise ValueError(f"{ends[-1]!r} is missing in a template")
    return nodes, None


def _fold_expr(e: Expr, filters: Filters) -> Expr:
    if isinstance(e, Filter):
        value = _fold_expr(e.value, filters)
        return Const(filters[e.name](value.value)) if isinstance(value, Const) else Filter(value, e.name)
    if isinstance(e, Binary):
        left, right = _fold_expr(e.left, filters), _fold_expr(e.right, filters)
        if isinstance(left, Const) and isinstance(right, Const):
            return Const(_OPERATORS[e.op](left.value, right.value))
        return Binary(e.op, left, right)
    return e


def fold(nodes: list[Node], filters: Filters) -> list[Node]:
    """The tree with constant expressions evaluated, constant branches decided and
    neighbouring constant outputs joined."""
    out: list[Node] = []
    for node in nodes:
        if isinstance(node, Output):
            value = _fold_expr(node.value, filters)
            if isinstance(value, Const) and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                out[-1] = Output(Const(str(out[-1].value.value) + str(value.value)))
            else:
                out.append(Output(value))
        elif isinstance(node, If):
            test = _fold_expr(node.test, filters)
            then, other = fold(node.then, filters), fold(node.other, filters)
            out += (then if test.value else other) if isinstance(test, Const) else [If(test, then, other)]
        elif isinstance(node, For):
            out.append(For(node.name, node.items, fold(node.body, filters)))
        else:
            out.append(Generation(fold(node.body, filters)))
    return out


_OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: str(a) + str(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
}


def _compile_expr(e: Expr, filters: Filters) -> Callable[[Scope], object]:
    if isinstance(e, Const):
        return lambda scope, value=e.value: value
    if isinstance(e, Filter):
        inner, apply = _compile_expr(e.value, filters), filters[e.name]
        return lambda scope: apply(inner(scope))
    if isinstance(e, Binary):
        left, right, op = _compile_expr(e.left, filters), _compile_expr(e.right, filters), _OPERATORS[e.op]
        return lambda scope: op(left(scope), right(scope))

    def look_up(scope: Scope) -> object:
        value = scope[e.name]
        for name in e.fields:
            value = value[name]
        return value

    return look_up


def _compile(nodes: list[Node], filters: Filters, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_compile_node(node, filters, learned) for node in nodes]

    def run(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return run


def _compile_node(node: Node, filters: Filters, learned: bool) -> Callable[[Scope], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _compile_expr(node.value, filters)
        return lambda scope: iter(((str(value(scope)), learned),))
    if isinstance(node, Generation):
        return _compile(node.body, filters, True)
    if isinstance(node, If):
        test = _compile_expr(node.test, filters)
        then, other = _compile(node.then, filters, learned), _compile(node.other, filters, learned)
        return lambda scope: then(scope) if test(scope) else other(scope)
    body = _compile(node.body, filters, learned)

    def loop(scope: Scope) -> Iterator[Piece]:
        for item in scope[node.items]:
            yield from body(scope | {node.name: item})

    return loop


def compile_template(template: str, filters: Filters) -> Callable[..., Iterator[Piece]]:
    """A function of the template's variables that yields its output in pieces.

    Loops read their iterable lazily, so a conversation of any length renders in the
    memory of one turn."""
    run = _compile(fold(parse(template), filters), filters, False)
    return lambda **variables: run(variables)
