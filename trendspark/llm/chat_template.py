"""A small template language for chat transcripts, compiled to Python closures.

    {{ expression }}                                  writes a value
    {% for m in messages %} ... {% endfor %}          loops
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}          marks text that a model learns to write

Expressions are literals, names, fields (``m.role``), ``+``, comparisons,
``and``/``or``/``not`` and the functions given to ``compile_template``.  Nothing
else can be named, so a template cannot reach Python objects.  The source is
parsed into a tree, constant parts are computed once, and each node becomes a
closure that yields pieces of text.  Messages may come from an iterator: a long
conversation is never held whole.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Scope = dict[str, object]
#: A piece of text and whether it lies between generation markers.
Piece = tuple[str, bool]
Render = Callable[[Scope], Iterator[Piece]]

BLOCK = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne}


class TemplateError(ValueError):
    """The template's source is not valid."""


@dataclass(frozen=True)
class Value:
    """An expression: a constant, or a function of the scope."""

    constant: bool
    of: Callable[[Scope], object]


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Output:
    value: Value


@dataclass(frozen=True)
class Loop:
    name: str
    items: Value
    body: list


@dataclass(frozen=True)
class Branch:
    test: Value
    then: list
    other: list


@dataclass(frozen=True)
class Generation:
    body: list


def value_of(node: ast.expr, functions: dict[str, Callable]) -> Value:
    """An expression's tree as a closure; one without names is computed now."""
    parts: list[Value] = []

    def part(child: ast.expr) -> Callable[[Scope], object]:
        parts.append(value_of(child, functions))
        return parts[-1].of

    match node:
        case ast.Constant(value=str() | int() | None as constant):
            return Value(True, lambda scope: constant)
        case ast.Name(id=name):
            return Value(False, lambda scope: scope[name])
        case ast.Attribute(value=owner, attr=field):
            get = part(owner)
            run = lambda scope: get(scope)[field]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = part(left), part(right)
            run = lambda scope: a(scope) + b(scope)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
            a, b, test = part(left), part(right), COMPARE[type(op)]
            run = lambda scope: test(a(scope), b(scope))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            a = part(operand)
            run = lambda scope: not a(scope)
        case ast.BoolOp(op=op, values=values):
            each, every = [part(v) for v in values], all if isinstance(op, ast.And) else any
            run = lambda scope: every(v(scope) for v in each)
        case ast.Call(func=ast.Name(id=name), args=args, keywords=[]) if name in functions:
            each, function = [part(v) for v in args], functions[name]
            run = lambda scope: function(*(v(scope) for v in each))
        case _:
            raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")
    if all(p.constant for p in parts):
        constant = run({})
        return Value(True, lambda scope: constant)
    return Value(False, run)


def parse(source: str, functions: dict[str, Callable]) -> list:
    """The template's syntax tree, with constant parts folded."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for m in BLOCK.finditer(source):
        tokens.append(("text", source[at : m.start()]))
        tokens.append(("output", m[1].strip()) if m[1] is not None else ("tag", m[2].strip()))
        at = m.end()
    tokens.append(("text", source[at:]))
    tokens.reverse()

    def expression(code: str) -> Value:
        try:
            return value_of(ast.parse(code.strip(), mode="eval").body, functions)
        except SyntaxError as e:
            raise TemplateError(f"not an expression: {code}") from e

    def block(*ends: str) -> tuple[list, str]:
        """Nodes up to one of the closing tags, and that tag."""
        nodes: list = []
        while tokens:
            kind, code = tokens.pop()
            word, _, rest = code.partition(" ")
            if kind == "text":
                nodes.append(Text(code))
            elif kind == "output":
                nodes.append(Output(expression(code)))
            elif code in ends:
                return fold(nodes), code
            elif word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest)):
                nodes.append(Loop(m[1], expression(m[2]), block("endfor")[0]))
            elif word == "if":
                then, end = block("else", "endif")
                nodes.append(Branch(expression(rest), then, block("endif")[0] if end == "else" else []))
            elif code == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown or misplaced tag: {code}")
        if ends:
            raise TemplateError(f"missing tag: {ends[-1]}")
        return fold(nodes), ""

    return block()[0]


def fold(nodes: list) -> list:
    """Constant outputs become text, decided branches their taken side, and texts in a row one."""
    folded: list = []
    for node in nodes:
        if isinstance(node, Output) and node.value.constant:
            node = Text(written(node.value.of({})))
        if isinstance(node, Branch) and node.test.constant:
            new = node.then if node.test.of({}) else node.other
        else:
            new = [node]
        for item in new:
            if isinstance(item, Text) and folded and isinstance(folded[-1], Text):
                folded[-1] = Text(folded[-1].text + item.text)
            elif item != Text(""):
                folded.append(item)
    return folded


def written(value: object) -> str:
    return "" if value is None else str(value)


def closure(nodes: list, learned: bool = False) -> Render:
    """A function that renders the nodes one after another."""
    renders = [node_closure(node, learned) for node in nodes]

    def render(scope: Scope) -> Iterator[Piece]:
        for each in renders:
            yield from each(scope)

    return render


def node_closure(node, learned: bool) -> Render:
    match node:
        case Text(text):
            piece = (text, learned)
            return lambda scope: iter((piece,))
        case Output(value):
            return lambda scope: iter(((written(value.of(scope)), learned),))
        case Generation(body):
            return closure(body, True)
        case Branch(test, then, other):
            yes, no = closure(then, learned), closure(other, learned)
            return lambda scope: yes(scope) if test.of(scope) else no(scope)
        case Loop(name, items, body):
            inner = closure(body, learned)

            def loop(scope: Scope) -> Iterator[Piece]:
                for item in items.of(scope):
                    yield from inner({**scope, name: item})

            return loop
    raise TypeError(node)


def compile_template(source: str, functions: dict[str, Callable] | None = None) -> Render:
    """The template as a function from its variables to pieces of text."""
    return closure(parse(source, functions or {}))
