"""Turn chat records of different layouts into one training text each, with a loss mask.

Records are variants, from JSON lines (``parse_json``) or table rows
(``to_variant_object``).  The nested field paths of each record are hashed; the
hash selects the layout, which says where roles and texts lie.  Everything here
is a column expression, so it runs inside Spark's own execution.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Messages:
    """Turns that name their speaker: the elements of the array ``each``, or the record itself without one."""

    name: str
    role: str
    text: str
    each: str = ""

    def paths(self) -> tuple[list[str], list[str]]:
        inside = f"{self.each}[]." if self.each else ""
        return [inside + self.role, inside + self.text], []

    def turns(self, record: Column) -> Column:
        turn = lambda r: F.struct(_canonical_role(_text(r, self.role)).alias("role"), _text(r, self.text).alias("text"))
        if not self.each:
            return F.array(turn(record))
        return F.transform(F.try_variant_get(record, f"$.{self.each}", "array<variant>"), turn)


@dataclass(frozen=True)
class Fields:
    """One field path or more for each turn: (role, paths).  Texts of several paths are set apart by an empty line."""

    name: str
    said: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[list[str], list[str]]:
        every = [path for _, paths in self.said for path in paths]
        return [p for p in every if p not in self.optional], list(self.optional)

    def turns(self, record: Column) -> Column:
        turns = []
        for role, paths in self.said:
            text = F.array_join(F.filter(F.array(*(_text(record, p) for p in paths)), lambda t: t != ""), "\n\n")
            needed = F.lit(True) if set(paths) - set(self.optional) else text != ""
            turns.append(F.when(needed, F.struct(F.lit(role).alias("role"), text.alias("text"))))
        return F.array_compact(F.array(*turns))


#: Common layouts of chat and instruction data.
LAYOUTS = (
    Messages("turn rows", "role", "text"),
    Messages("messages", "role", "content", "messages"),
    Messages("messages in parts", "role", "content[].text", "messages"),
    Messages("conversations", "from", "value", "conversations"),
    Fields("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")),
    Fields("prompt and response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    Fields("prompt and completion", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    Fields("question and answer", (("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))), ("system",)),
)

#: Names that some layouts give to the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _canonical_role(role: Column) -> Column:
    out = role
    for name, usual in ROLES.items():
        out = F.when(role == name, usual).otherwise(out)
    return out


def _text(record: Column, path: str) -> Column:
    """The text at a path, '' if null or missing; texts of array elements are joined."""
    head, _, rest = path.partition("[].")
    if not rest:
        return F.coalesce(F.try_variant_get(record, f"$.{head}", "string"), F.lit(""))
    elements = F.try_variant_get(record, f"$.{head}", "array<variant>")
    return F.coalesce(F.array_join(F.transform(elements, lambda e: _text(e, rest)), ""), F.lit(""))


def _has(record: Column, path: str) -> Column:
    """Whether the record has the path, be its value null or not."""
    head, _, rest = path.partition("[].")
    if not rest:
        return F.try_variant_get(record, f"$.{head}", "variant").isNotNull()
    elements = F.try_variant_get(record, f"$.{head}", "array<variant>")
    return F.coalesce(F.exists(elements, lambda e: _has(e, rest)), F.lit(False))


def _inner(paths: set[str]) -> set[str]:
    """Without paths that only lead to longer ones."""
    return {p for p in paths if not any(q.startswith(f"{p}[].") for q in paths)}


def fingerprint(record: Column, layouts=LAYOUTS) -> Column:
    """A hash of all nested field paths of the record that any of the layouts names."""
    every = {p for layout in layouts for paths in layout.paths() for p in paths}
    has = {p: _has(record, p) for p in every}
    for p in every:
        for longer in (q for q in every if q.startswith(f"{p}[].")):
            has[p] = has[p] & ~_has(record, longer)
    return F.xxhash64(F.concat_ws("\n", *(F.when(has[p], F.lit(p)) for p in sorted(every))))


def _fingerprints(layout) -> list[Column]:
    """The fingerprints of records in this layout, with and without its optional fields."""
    needed, optional = layout.paths()
    some = (c for n in range(len(optional) + 1) for c in combinations(optional, n))
    return [F.xxhash64(F.lit("\n".join(sorted(_inner({*needed, *chosen}))))) for chosen in some]


def canonical_turns(records: DataFrame, record: str = "record", layouts=LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text) to records, given as a variant column.

    Fields that no layout names don't matter.  A record whose known fields fit no
    layout, or that is null, gets a null layout and no turns.  Null roles and
    texts are empty.
    """
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for each in layouts:
        fits = F.col("_fingerprint").isin(*_fingerprints(each))
        layout = F.when(fits, each.name).otherwise(layout)
        turns = F.when(fits, each.turns(F.col(record))).otherwise(turns)
    return records.withColumn("_fingerprint", fingerprint(F.col(record), layouts)).withColumns({"layout": layout, "turns": turns}).drop("_fingerprint")


@dataclass(frozen=True)
class Template:
    """Marks around the turns of a training text, and what else a tokenizer may take for a mark.

    A mark or control string inside a text gets a backslash after its first
    character, and one more if it has some there already; ``unescaped`` takes one
    away again, which restores every text.
    """

    start: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    controls: tuple[str, ...] = ("<s>", "</s>", "<unk>", "<|endoftext|>", "<|startoftext|>", "[INST]", "[/INST]", "<SYS>", "</SYS>")
    learned: tuple[str, ...] = ("assistant",)  # roles whose texts count for the loss

    def __post_init__(self) -> None:
        if any(c in rest for rest in self._rests for c in (*self._firsts, "\\", "\n")) or "" in self._rests:
            raise ValueError("a control string needs two characters, and its first one may not occur again in any of them")

    @property
    def _every(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.controls)

    @property
    def _firsts(self) -> set[str]:
        return {c[:1] for c in self._every}

    @property
    def _rests(self) -> set[str]:
        return {c[1:] for c in self._every}

    def _place(self, slashes: str) -> str:
        """Pattern of a control string's first character and the backslashes after it."""
        firsts, rests = ("|".join(map(re.escape, sorted(x))) for x in (self._firsts, self._rests))
        return rf"({firsts}){slashes}(?={rests})"

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._place(r"(\\*)"), r"$1\\$2")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._place(r"\\(\\*)"), "$1$2")


TEMPLATE = Template()


def segments(turns: Column, template: Template = TEMPLATE) -> Column:
    """The formatted turns as pieces (text, loss), which joined give the training text.

    A piece counts for the loss if it is the text of a learned role; marks never do.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        opening = F.concat(F.lit(template.start), template.escaped(role), F.lit(template.middle))
        return F.array(piece(opening, F.lit(False)), piece(template.escaped(text), role.isin(*template.learned)), piece(F.lit(template.end), F.lit(False)))

    return F.flatten(F.transform(turns, pieces))


def training_text(pieces: Column) -> Column:
    return F.array_join(pieces["text"], "")


def read_turns(text: Column, template: Template = TEMPLATE) -> Column:
    """The turns (role, text) of a training text."""
    parts = F.split(text, re.escape(template.start))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.middle, 1)
        said = F.substring_index(F.substring_index(part, template.middle, -1), template.end, 1)
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(said).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(pieces: Column, template: Template = TEMPLATE) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: template.unescaped(p["text"])), "")


def gathered(records: DataFrame, key: str, order: str) -> DataFrame:
    """``key`` and all ``turns`` of its records, by ``order`` (null last), then role and text.

    For layouts that spread a conversation over several rows.  Lists are begun
    before the shuffle; one conversation always becomes one row.
    """
    rows = F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("order"), "turns")
    return records.groupBy(key).agg(F.flatten(F.transform(F.array_sort(F.collect_list(rows)), lambda r: r["turns"])).alias("turns"))


def formatted_conversations(rows: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """conv_id and ``segments`` of each conversation, from rows of one turn each (conv_id, turn, role, text).

    Rows without conv_id make up one conversation.  Repeated rows are repeated
    turns, and null roles and texts are empty.  Other columns don't matter.
    """
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    return gathered(canonical_turns(records), "conv_id", "turn").select("conv_id", segments(F.col("turns"), template).alias("segments"))
