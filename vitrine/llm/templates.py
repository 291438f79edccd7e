"""A small template language for chat formats, compiled to Python closures.

    {{ value }}                                  writes a value
    {% for m in messages %} ... {% endfor %}     once per message, with loop.index, loop.first, loop.last
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     marks what the model should learn to write

Values are names, ``name.field``, strings, whole numbers, ``true``, ``false``
and ``none``; they combine by ``or and not == != in +`` and parentheses, and
pass through filters by ``|``. There are no calls, no imports and no access to
Python attributes, so a template from anyone can only arrange what it is given.
What does not depend on the messages is computed when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

Piece = tuple[str, bool]
Filters = dict[str, Callable[[str], str]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([A-Za-z_]\w*)|(==|!=|[().+|]))""", re.S)
_ESCAPED = {"n": "\n", "t": "\t"}
_WORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """A template that does not follow the language."""


@dataclass(frozen=True)
class Node:
    """A part of the syntax tree: what it is, and its parts or values."""

    kind: str
    parts: tuple = ()


class _Expression:
    """Reads one expression, weakest operators first."""

    LEVELS = (("or",), ("and",), ("==", "!=", "in"), ("+",))

    def __init__(self, source: str, filters: Filters):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:].strip()[:20]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at, self.filters = 0, filters

    def read(self) -> Node:
        node = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != 2 and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def binary(self, level: int) -> Node:
        if level == len(self.LEVELS):
            return self.filtered()
        if level == 2 and self.take("not"):
            return Node("not", (self.binary(level),))
        node = self.binary(level + 1)
        while sign := self.take(*self.LEVELS[level]):
            node = Node(sign, (node, self.binary(level + 1)))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            name = self.tokens[self.at][1] if self.at < len(self.tokens) else ""
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            self.at += 1
            node = Node("filter", (name, node))
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
            return node
        if self.at == len(self.tokens):
            raise TemplateError("a value is missing")
        kind, text = self.tokens[self.at]
        self.at += 1
        if kind == 1:
            return Node("constant", (int(text),))
        if kind == 2:
            return Node("constant", (re.sub(r"\\(.)", lambda m: _ESCAPED.get(m[1], m[1]), text[1:-1], flags=re.S),))
        if kind == 3:
            if text in _WORDS:
                return Node("constant", (_WORDS[text],))
            path = [text]
            while self.take("."):
                path.append(self.tokens[self.at][1] if self.at < len(self.tokens) else "")
                self.at += 1
            return Node("name", tuple(path))
        raise TemplateError(f"unexpected {text!r}")


def parse(source: str, filters: Filters) -> Node:
    """The syntax tree of a template."""
    tags, last = [], 0
    for tag in _TAG.finditer(source):
        tags += [("text", source[last:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("block", tag[2].strip())]
        last = tag.end()
    tags.append(("text", source[last:]))
    tags.reverse()

    def body(*ends: str) -> tuple[Node, str]:
        parts = []
        while tags:
            kind, text = tags.pop()
            word, _, rest = text.partition(" ")
            if kind == "text":
                parts.append(Node("write", (Node("constant", (text,)),)))
            elif kind == "value":
                parts.append(Node("write", (_Expression(text, filters).read(),)))
            elif word in ends:
                return Node("all", tuple(parts)), text
            elif word == "for":
                names = re.fullmatch(r"(\w+)\s+in\s+messages", rest.strip())
                if not names:
                    raise TemplateError("a loop goes over messages")
                parts.append(Node("for", (names[1], body("endfor")[0])))
            elif word == "generation":
                parts.append(Node("generation", (body("endgeneration")[0],)))
            elif word == "if":
                parts.append(branch(rest))
            else:
                raise TemplateError(f"unexpected {text!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return Node("all", tuple(parts)), ""

    def branch(test: str) -> Node:
        yes, end = body("elif", "else", "endif")
        no = Node("all")
        if end.startswith("elif"):
            no = branch(end[4:])
        elif end == "else":
            no = body("endif")[0]
        return Node("if", (_Expression(test, filters).read(), yes, no))

    return body()[0]


_SIGNS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "in": lambda a, b: _text(a) in _text(b),
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Node, filters: Filters) -> Node:
    """The tree with constant parts computed, and neighbouring constant texts joined."""
    parts = tuple(fold(part, filters) if isinstance(part, Node) else part for part in node.parts)
    node = Node(node.kind, parts)
    if node.kind == "all":
        flat: list[Node] = []
        for part in parts:
            for piece in part.parts if part.kind == "all" else (part,):
                if piece.kind == "write" and piece.parts[0].kind == "constant":
                    text = _text(piece.parts[0].parts[0])
                    if flat and flat[-1].kind == "write" and flat[-1].parts[0].kind == "constant":
                        text = flat.pop().parts[0].parts[0] + text
                    piece = Node("write", (Node("constant", (text,)),))
                    if not text:
                        continue
                flat.append(piece)
        return Node("all", tuple(flat))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].parts[0] else parts[2]
    inner = [part for part in parts if isinstance(part, Node)]
    if node.kind in ("not", "filter", "or", "and", *_SIGNS) and all(part.kind == "constant" for part in inner):
        return Node("constant", (_value(node, filters)({}),))
    return node


def _value(node: Node, filters: Filters) -> Callable[[dict], Any]:
    """A closure that computes an expression from the names in scope."""
    if node.kind == "constant":
        value = node.parts[0]
        return lambda scope: value
    if node.kind == "name":
        first, *fields = node.parts

        def look(scope: dict) -> Any:
            found = scope.get(first)
            for field in fields:
                found = found.get(field) if isinstance(found, dict) else None
            return found

        return look
    if node.kind == "filter":
        apply, inner = filters[node.parts[0]], _value(node.parts[1], filters)
        return lambda scope: apply(_text(inner(scope)))
    left, *rest = [_value(part, filters) for part in node.parts]
    if node.kind == "not":
        return lambda scope: not left(scope)
    right = rest[0]
    if node.kind == "or":
        return lambda scope: left(scope) or right(scope)
    if node.kind == "and":
        return lambda scope: left(scope) and right(scope)
    sign = _SIGNS[node.kind]
    return lambda scope: sign(left(scope), right(scope))


def _writer(node: Node, filters: Filters, marked: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """A closure that yields the pieces of a part of the template."""
    if node.kind == "write":
        value = _value(node.parts[0], filters)
        return lambda scope: iter(((_text(value(scope)), marked),))
    if node.kind == "generation":
        return _writer(node.parts[0], filters, True)
    if node.kind == "if":
        test, (yes, no) = _value(node.parts[0], filters), [_writer(part, filters, marked) for part in node.parts[1:]]
        return lambda scope: yes(scope) if test(scope) else no(scope)
    if node.kind == "for":
        name, inside = node.parts[0], _writer(node.parts[1], filters, marked)

        def loop(scope: dict) -> Iterator[Piece]:
            messages = iter(scope["messages"])
            following = next(messages, None)
            index = 0
            while following is not None:
                message, following = following, next(messages, None)
                index += 1
                yield from inside(scope | {name: message, "loop": {"index": index, "first": index == 1, "last": following is None}})

        return loop
    steps = [_writer(part, filters, marked) for part in node.parts]

    def every(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return every


def compile_template(source: str, filters: Filters) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces of text, each with whether it is generated.

    Messages are read one at a time, once per loop, so a conversation of any
    length passes through in little memory.
    """
    write = _writer(fold(parse(source, filters), filters), filters)
    return lambda messages: write({"messages": messages})
