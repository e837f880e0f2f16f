"""Compile a chat template into closures: parse it, fold constants, and generate a function for each AST node."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from shoptrail.llm.template_syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    Generation,
    Loop,
    Name,
    Node,
    TemplateError,
    parse,
)


class Message(NamedTuple):
    """A chat message with its zero-based index and the total number of messages in its conversation."""

    role: str
    content: str
    index: int
    total: int


class Output:
    """A buffer of rendered text and its loss mask spans, measured in code points."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Message, Output], None]


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


# Allowlists of the fields and operators available to templates.
_FIELDS: dict[str, Callable[[Message], object]] = {
    "message.role": operator.attrgetter("role"),
    "message.content": operator.attrgetter("content"),
    "loop.index0": operator.attrgetter("index"),
    "loop.index": lambda message: message.index + 1,
    "loop.length": operator.attrgetter("total"),
    "loop.first": lambda message: message.index == 0,
    "loop.last": lambda message: message.index == message.total - 1,
}
_OPERATORS: dict[str, Callable[..., object]] = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "list": lambda *items: items,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}


@dataclass(frozen=True)
class CompiledTemplate:
    """Renderers for the sections before, inside and after the message loop. Messages are rendered independently."""

    opening: Renderer
    body: Renderer
    closing: Renderer

    def render(self, message: Message, output: Output) -> None:
        """Render one message, adding the opening before the first message and the closing after the last."""
        if message.index == 0:
            self.opening(message, output)
        self.body(message, output)
        if message.index == message.total - 1:
            self.closing(message, output)


def compile_template(source: str, constants: Mapping[str, object]) -> CompiledTemplate:
    """Compile a template with exactly one message loop. ``constants`` supplies all other template variables."""
    nodes = fold_constants(
        parse(source), {name: Constant(value) for name, value in constants.items()}
    ).nodes
    loop_indices = [i for i, node in enumerate(nodes) if isinstance(node, Loop)]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over the messages")
    sections = (
        Block(nodes[: loop_indices[0]]),
        nodes[loop_indices[0]].body,
        Block(nodes[loop_indices[0] + 1 :]),
    )
    return CompiledTemplate(*map(_build_renderer, sections))


def fold_constants(node: Node, scope: Mapping[str, Node]) -> Node:
    """Resolve names, evaluate constant expressions, eliminate dead branches, and merge adjacent text."""
    match node:
        case Name(path):
            if path not in scope:
                raise TemplateError(f"a template cannot read {path!r} here")
            return scope[path]
        case Apply(name, operands):
            if name not in _OPERATORS:
                raise TemplateError(f"there is no filter {name!r}")
            operands = tuple(fold_constants(operand, scope) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _OPERATORS[name](*(operand.value for operand in operands))
                )
            if name in ("and", "or") and isinstance(operands[0], Constant):
                return operands[bool(operands[0].value) == (name == "and")]
            return Apply(name, operands)
        case Conditional(condition, then, otherwise):
            condition, then, otherwise = (
                fold_constants(child, scope) for child in (condition, then, otherwise)
            )
            if isinstance(condition, Constant):
                return then if condition.value else otherwise
            return Conditional(condition, then, otherwise)
        case Generation(body):
            return Generation(fold_constants(body, scope))
        case Loop(variable, body):
            fields = {
                path.replace("message.", f"{variable}."): Name(path) for path in _FIELDS
            }
            return Loop(variable, fold_constants(body, {**scope, **fields}))
        case Block(nodes):
            merged: list[Node] = []
            for folded in (fold_constants(child, scope) for child in nodes):
                for child in folded.nodes if isinstance(folded, Block) else (folded,):
                    if isinstance(child, Constant):
                        prefix = (
                            merged.pop().value
                            if merged and isinstance(merged[-1], Constant)
                            else ""
                        )
                        child = Constant(prefix + _as_text(child.value))
                    merged += [child] if child != Constant("") else []
            return Block(tuple(merged))
    return node


def _build_renderer(node: Node, masked: bool = False) -> Renderer:
    match node:
        case Loop():
            raise TemplateError("the loop over the messages must be outermost")
        case Block(nodes):
            renderers = [_build_renderer(child, masked) for child in nodes]

            def render_block(message: Message, output: Output) -> None:
                for renderer in renderers:
                    renderer(message, output)

            return renderers[0] if len(renderers) == 1 else render_block
        case Conditional(condition, then, otherwise):
            predicate = _build_evaluator(condition)
            then_fn = _build_renderer(then, masked)
            else_fn = _build_renderer(otherwise, masked)
            return lambda message, output: (then_fn if predicate(message) else else_fn)(
                message, output
            )
        case Generation(body):
            render_body = _build_renderer(body, masked=True)

            def render_with_mask(message: Message, output: Output) -> None:
                start = output.length
                render_body(message, output)
                output.spans.append((start, output.length))

            return render_body if masked else render_with_mask
    evaluate = _build_evaluator(node)
    return lambda message, output: output.write(_as_text(evaluate(message)))


def _build_evaluator(node: Node) -> Callable[[Message], object]:
    match node:
        case Constant(value):
            return lambda message: value
        case Name(path):
            return _FIELDS[path]
        case Conditional(condition, then, otherwise):
            predicate, then_fn, else_fn = map(
                _build_evaluator, (condition, then, otherwise)
            )
            return lambda message: (then_fn if predicate(message) else else_fn)(message)
    operator_fn = _OPERATORS[node.operator]
    operands = [_build_evaluator(operand) for operand in node.operands]
    return lambda message: operator_fn(*(operand(message) for operand in operands))
