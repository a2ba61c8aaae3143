"""Chat turns as training text, with the loss on what the assistant says.

The template is a black box: a function from messages to text. Rendering a
conversation with one turn more and comparing with the output before shows which
text the turn adds, so the spans hold for any template. An output that does not
begin with the one before shows a template that rewrites its history. A template
sees all messages from the first on, unless it declares that it renders each turn
by itself (``separate_turns``).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Message = tuple[str, str]
"""Role and text."""
Template = Callable[[list[Message], bool], str]
"""Messages, and whether to open an assistant's turn after them."""

#: Turns that stay in view of a template with ``separate_turns``. Longer conversations are rendered in overlapping stretches.
CONTEXT = 6
PART_CHARS = 1 << 20

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
COLUMNS = "conv_id long, part int, formatted string, loss array<struct<start:int,end:int>>, rewrites_history boolean"


def escape(text: str) -> str:
    """Keep a text from holding control strings: ``<|`` gets a backslash inside, ``<\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(messages: list[Message], open_assistant: bool = False) -> str:
    """The usual template: each turn between start and end marks, its role on the first line."""
    turns = [f"<|im_start|>{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n{escape(text)}<|im_end|>\n"
             for role, text in messages]
    return "".join(turns) + "<|im_start|>assistant\n" * open_assistant


marked_turns.separate_turns = True


def read_turns(formatted: str) -> Iterator[Message]:
    """The turns of a text that ``marked_turns`` made."""
    for turn in re.finditer(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL):
        yield unescape(turn[1].replace("%0A", "\n").replace("%25", "%")), unescape(turn[2])


class Conversation:
    """Renders a conversation turn by turn."""

    def __init__(self, template: Template):
        self.template, self.recent, self.before = template, [], template([], False)
        self.separate = getattr(template, "separate_turns", False)

    def add(self, role: str, text: str) -> tuple[str, tuple[int, int] | None, bool]:
        """The text that a turn adds, the span in it that carries loss, and whether earlier text changed."""
        after = self.template([*self.recent, (role, text)], False)
        rewrites = not after.startswith(self.before)
        added, span = after if rewrites else after[len(self.before):], None
        if role == "assistant" and not rewrites:
            head = len(self.template(self.recent, True)) - len(self.before)
            frame = len(self.template([*self.recent, (role, "")], False)) - len(self.before)
            span = (head, len(added) - (frame - head))
        self.recent.append((role, text))
        self.before = after
        if self.separate and len(self.recent) >= 2 * CONTEXT:
            self.recent = self.recent[-CONTEXT:]
            self.before = self.template(self.recent, False)
        return added, span, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Training text of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored. Turns follow by ``turn`` (null first), ties by role and text;
    repeated rows are repeated turns. A null role or text is empty. ``loss``
    holds the assistant's texts as spans of code points. A conversation is one
    row, or several ``part`` rows of whole turns if it is longer than a million
    characters, so that a task need not hold a long one whole if the template has
    ``separate_turns``; any other is given all messages so far for each turn. Where the template
    rewrites its history the row says so, and the turn concerned carries no loss.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, part = None, None, 0
        pieces, spans, length, rewritten = [], [], 0, False
        done: list[tuple] = []

        def rows() -> pa.RecordBatch:
            ids, parts, texts, losses, flags = zip(*done)
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(texts, pa.string()),
                 pa.array(losses, SPANS), pa.array(flags, pa.bool_())],
                ["conv_id", "part", "formatted", "loss", "rewrites_history"])

        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False).tolist() for c in ("conv_id", "role", "text")]
            for conv_id, role, text in zip(*columns):
                if conversation is None or conv_id != current or length > PART_CHARS:
                    if pieces:
                        done.append((current, part, "".join(pieces), spans, rewritten))
                    part = part + 1 if conversation is not None and conv_id == current else 0
                    if not part:
                        current, conversation = conv_id, Conversation(template)
                    pieces, spans, length, rewritten = [], [], 0, False
                added, span, changed = conversation.add(role or "", text or "")
                if span:
                    spans.append({"start": length + span[0], "end": length + span[1]})
                pieces.append(added)
                length += len(added)
                rewritten |= changed
            if done:
                yield rows()
        if pieces:
            done.append((current, part, "".join(pieces), spans, rewritten))
            yield rows()

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, COLUMNS))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold: turns and loss of each conversation, as counts and checksums.

    Takes what ``format_conversations`` returns, in its order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict | None = None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([state | {k: state[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}])

        for batch in batches:
            for part in batch.to_pylist():
                if state is None or part["conv_id"] != state["conv_id"]:
                    if state:
                        yield row()
                    state = {"conv_id": part["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(),
                             "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, text in read_turns(part["formatted"]):
                    state["n_turns"] += 1
                    state["turns_sha256"].update(f"{role}\n{text}\n".encode())
                for span in part["loss"]:
                    text = unescape(part["formatted"][span["start"]:span["end"]])
                    state["loss_chars"] += len(text)
                    state["loss_sha256"].update(text.encode())
                state["formatted_chars"] += len(part["formatted"])
        if state:
            yield row()

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
