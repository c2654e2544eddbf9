"""A small template language for conversations, compiled to Python closures.

``{{ value | filter }}`` writes a value; ``{% for x in list %}``, ``{% if value == 'text' %}`` with
``{% else %}``, and ``{% generation %}`` around what a model should learn to say are closed by
``{% endfor %}``, ``{% endif %}`` and ``{% endgeneration %}``. Values are quoted text or names with
dots. A template reaches only the data given to it: there are no calls and no attributes
of Python objects. Constant parts are folded when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each turn has its role and text between control strings; assistants' texts are learnt.
TEMPLATE = ("{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>{% if message.role == 'assistant' %}"
            "{% generation %}{{ message.text | escape }}{% endgeneration %}{% else %}{{ message.text | escape }}{% endif %}"
            "<|end|>{% endfor %}")

Scope = dict[str, object]
Write = Callable[[str], None]
Render = Callable[[Scope, "Output"], None]


def escape(text: str) -> str:
    """Break every control string ``<|`` of a text by a backslash, so that ``unescape`` restores it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass
class Output:
    """Rendered text in parts, and the spans of it inside generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[dict[str, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass
class Node:
    """A syntax tree node: a tag's name and words, and the nodes inside it."""

    tag: str
    words: list[str]
    inside: list[Node] = field(default_factory=list)
    otherwise: list[Node] = field(default_factory=list)


_VALUE = r"(?:'[^']*'|\"[^\"]*\"|[A-Za-z_][\w.]*)"
_FORMS = {
    "for": rf"for\s+(\w+)\s+in\s+({_VALUE})", "if": rf"if\s+({_VALUE})(?:\s*(==|!=)\s*({_VALUE}))?",
    "generation": "generation", "value": rf"({_VALUE})((?:\s*\|\s*\w+)*)",
}


def parse(source: str) -> list[Node]:
    """The syntax tree of a template; malformed templates raise ``ValueError``."""
    root = Node("root", [])
    stack, target = [root], [root.inside]
    for part in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S):
        inner = part[2:-2].strip()
        if part.startswith("{{"):
            found = re.fullmatch(_FORMS["value"], inner)
            if not found:
                raise ValueError(f"not a value: {part}")
            target[-1].append(Node("value", [found[1], *re.findall(r"\w+", found[2])]))
        elif part.startswith("{%") and inner == "else" and stack[-1].tag == "if":
            target[-1] = stack[-1].otherwise
        elif part.startswith("{%") and len(stack) > 1 and inner == f"end{stack[-1].tag}":
            stack.pop()
            target.pop()
        elif part.startswith("{%"):
            tag = inner.split()[0] if inner else ""
            found = re.fullmatch(_FORMS.get(tag, "(?!)"), inner) if tag != "value" else None
            if not found:
                raise ValueError(f"unknown or misplaced tag: {part}")
            node = Node(tag, [x or "" for x in found.groups()])
            target[-1].append(node)
            stack.append(node)
            target.append(node.inside)
        elif part:
            target[-1].append(Node("text", [part]))
    if len(stack) > 1:
        raise ValueError(f"{stack[-1].tag} is not closed")
    return root.inside


def fold(nodes: list[Node]) -> list[Node]:
    """Evaluate constant values and conditions, and join neighbouring texts."""
    folded: list[Node] = []
    for node in nodes:
        node = Node(node.tag, node.words, fold(node.inside), fold(node.otherwise))
        more = [node]
        if node.tag == "value" and node.words[0][0] in "'\"":
            text = node.words[0][1:-1]
            for name in node.words[1:]:
                text = FILTERS[name](text)
            more = [Node("text", [text])]
        elif node.tag == "if" and all(w[0] in "'\"" for w in node.words[::2] if w):
            left, sign, right = node.words
            holds = ((left[1:-1] == right[1:-1]) == (sign == "==")) if sign else bool(left[1:-1])
            more = node.inside if holds else node.otherwise
        for x in more:
            if x.tag == "text" and folded and folded[-1].tag == "text":
                folded[-1] = Node("text", [folded[-1].words[0] + x.words[0]])
            else:
                folded.append(x)
    return folded


def _reader(word: str) -> Callable[[Scope], object]:
    if word[0] in "'\"":
        return lambda scope: word[1:-1]
    first, *rest = word.split(".")

    def read(scope: Scope) -> object:
        value = scope.get(first)
        for name in rest:
            value = value.get(name) if isinstance(value, dict) else None
        return value
    return read


def _closure(node: Node) -> Render:
    if node.tag == "text":
        return lambda scope, out: out.write(node.words[0])
    if node.tag == "value":
        read, filters = _reader(node.words[0]), [FILTERS[name] for name in node.words[1:]]

        def value(scope: Scope, out: Output) -> None:
            text = read(scope)
            text = "" if text is None else str(text)
            for change in filters:
                text = change(text)
            out.write(text)
        return value
    inside, otherwise = _sequence(node.inside), _sequence(node.otherwise)
    if node.tag == "for":
        read = _reader(node.words[1])

        def loop(scope: Scope, out: Output) -> None:
            for item in read(scope) or ():
                inside({**scope, node.words[0]: item}, out)
        return loop
    if node.tag == "if":
        left, right = _reader(node.words[0]), _reader(node.words[2]) if node.words[1] else None

        def branch(scope: Scope, out: Output) -> None:
            holds = bool(left(scope)) if right is None else (left(scope) == right(scope)) == (node.words[1] == "==")
            (inside if holds else otherwise)(scope, out)
        return branch

    def generation(scope: Scope, out: Output) -> None:
        start = out.length
        inside(scope, out)
        out.spans.append({"start": start, "end": out.length})
    return generation


def _sequence(nodes: list[Node]) -> Render:
    steps = [_closure(node) for node in nodes]

    def run(scope: Scope, out: Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def compile_template(source: str) -> Callable[[Scope], Output]:
    """A function that renders the template with the names given to it."""
    render = _sequence(fold(parse(source)))

    def rendered(scope: Scope) -> Output:
        out = Output()
        render(scope, out)
        return out
    return rendered


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for every conversation of ``turns`` ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, ties by role and text, nulls first; repeated rows are repeated turns.
    Null roles and texts count as empty, rows with a null ``conv_id`` are one conversation, and
    other columns are ignored. Spans count characters, end exclusive.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered = compile_template(template)
        for batch in batches:
            for low in range(0, len(batch), 64):
                part = batch.slice(low, 64)
                outputs = [rendered({"messages": messages}) for messages in part["messages"].to_pylist()]
                spans = pa.array([out.spans for out in outputs], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays([part["conv_id"], pa.array(["".join(out.parts) for out in outputs], pa.string()), spans],
                                                 ["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy(F.col("conv_id").cast("long")).agg(F.array_sort(F.collect_list(turn)).alias("messages"))
            .mapInArrow(render, "conv_id long, formatted string, loss_spans array<struct<start: int, end: int>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of what the default template has formatted."""
    turns = [part.split("<|text|>") for part in formatted.replace("<|turn|>", "").split("<|end|>")[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]
