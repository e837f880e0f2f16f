"""AST nodes and parser for chat templates.

The language is a small subset of Jinja: ``{{ value }}``, ``{# comment #}``, ``if`` with ``elif`` and ``else``, a
``for`` over ``messages``, and ``generation`` blocks marking the text the model is trained to generate. A ``-`` just
inside a tag strips adjacent whitespace. There are no calls, assignments or imports, and a dotted name is only a
lookup key, so a template cannot access any Python object.
"""

import re
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    """A literal value or raw template text."""

    value: object


@dataclass(frozen=True)
class Name:
    """A variable reference, stored as a dotted path."""

    path: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    operator: str
    operands: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """An ``if`` statement or expression. ``and`` and ``or`` are represented as operators instead."""

    condition: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order."""

    nodes: tuple["Node", ...]


@dataclass(frozen=True)
class Generation:
    """A block whose output is covered by the loss mask."""

    body: "Node"


@dataclass(frozen=True)
class Loop:
    """A loop whose body is rendered once per message."""

    variable: str
    body: "Node"


Node = Constant | Name | Apply | Conditional | Block | Generation | Loop

_STRING = r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'"""
_TAG = re.compile(
    rf"""\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^"'])*?\}}\}}|\{{%(?:{_STRING}|[^"'])*?%\}}""",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_LITERALS = {"true": True, "false": False, "none": None}
_NOT_PRECEDENCE = 3
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in")
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(_COMPARISONS, 4),
    "+": 5,
    "-": 5,
    "~": 6,
    "%": 7,
}


def parse(source: str) -> Block:
    """Parse template source into an AST."""
    return _StatementParser(source).block()


class _StatementParser:
    def __init__(self, source: str) -> None:
        texts = _TAG.split(source)
        tags = _TAG.findall(source)
        self.parts: list[Node | _Expression] = []
        for prev_tag, text, next_tag in zip(["", *tags], texts, [*tags, ""]):
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"a tag is not closed in {text!r}")
            text = text.lstrip() if prev_tag[-3:-2] == "-" else text
            self.parts.append(Constant(text.rstrip() if next_tag[2:3] == "-" else text))
            expression = _Expression(next_tag[2:-2].removeprefix("-").removesuffix("-"))
            if next_tag.startswith(("{{", "{%")):
                self.parts.append(
                    expression.whole() if next_tag.startswith("{{") else expression
                )
        self.parts.reverse()

    def block(self, *end_keywords: str) -> Block:
        """Parse up to the next tag starting with one of ``end_keywords``, without consuming that tag."""
        nodes = []
        while self.parts:
            part = self.parts[-1]
            if isinstance(part, _Expression) and part.peek() in end_keywords:
                return Block(tuple(nodes))
            self.parts.pop()
            nodes.append(
                self._statement(part) if isinstance(part, _Expression) else part
            )
        if end_keywords:
            raise TemplateError(f"{end_keywords[-1]} is missing")
        return Block(tuple(nodes))

    def _statement(self, tag: "_Expression") -> Node:
        if tag.accept("if"):
            return self._choice(tag)
        if tag.accept("for"):
            variable = tag.take()
            tag.expect("in", "messages", "")
            return Loop(variable, self._closed_by("endfor"))
        tag.expect("generation", "")
        return Generation(self._closed_by("endgeneration"))

    def _choice(self, tag: "_Expression") -> Conditional:
        condition = tag.whole()
        then = self.block("elif", "else", "endif")
        if self.parts[-1].accept("elif"):
            return Conditional(condition, then, self._choice(self.parts.pop()))
        if self.parts[-1].accept("else"):
            self.parts.pop().expect("")
        return Conditional(condition, then, self._closed_by("endif"))

    def _closed_by(self, end_keyword: str) -> Block:
        body = self.block(end_keyword)
        self.parts.pop().expect(end_keyword, "")
        return body


class _Expression:
    """Token stream and expression parser for a single tag. An empty token marks the end of input."""

    def __init__(self, source: str) -> None:
        self.source = source.strip()
        self.tokens = _TOKEN.findall(source)[::-1]

    def peek(self) -> str:
        return self.tokens[-1] if self.tokens else ""

    def take(self) -> str:
        return self.tokens.pop() if self.tokens else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and self.take() == token

    def expect(self, *tokens: str) -> None:
        if not all(map(self.accept, tokens)):
            raise TemplateError(
                f"unexpected {self.peek() or 'end'!r} in {self.source!r}"
            )

    def whole(self) -> Node:
        node = self._conditional()
        self.expect("")
        return node

    def _conditional(self) -> Node:
        node = self._binary(0)
        if not self.accept("if"):
            return node
        condition = self._binary(0)
        return Conditional(
            condition,
            node,
            self._conditional() if self.accept("else") else Constant(""),
        )

    def _binary(self, parent_precedence: int) -> Node:
        node = (
            Apply("not", (self._binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self._filtered()
        )
        while (
            _PRECEDENCE.get("in" if self.peek() == "not" else self.peek(), 0)
            > parent_precedence
        ):
            negated = self.accept("not")
            operator = self.peek()
            self.expect("in" if negated else operator)
            node = Apply(operator, (node, self._binary(_PRECEDENCE[operator])))
            node = Apply("not", (node,)) if negated else node
        return node

    def _filtered(self) -> Node:
        node = self._atom()
        while self.accept("|"):
            node = Apply("|" + self.take(), (node,))
        return node

    def _atom(self) -> Node:
        if self.accept("("):
            node = self._conditional()
            self.expect(")")
            return node
        if self.accept("["):
            items = [self._conditional()]
            while self.accept(","):
                items.append(self._conditional())
            self.expect("]")
            return Apply("list", tuple(items))
        token = self.take()
        if re.fullmatch(_STRING, token, re.DOTALL):
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda escape: _ESCAPES.get(escape[1], escape[1]),
                    token[1:-1],
                )
            )
        if token.isdecimal():
            return Constant(int(token))
        if token.lower() in _LITERALS:
            return Constant(_LITERALS[token.lower()])
        if not token.isidentifier():
            raise TemplateError(f"unexpected {token or 'end'!r} in {self.source!r}")
        while self.peek() in (".", "["):
            if self.take() == ".":
                token += "." + self.take()
            else:
                token += "." + self.take().strip("\"'")
                self.expect("]")
        return Name(token)
