"""Chat formatting for records of different layouts, with built-in functions only.

A record is recognised by its schema fingerprint, a hash of the nested field
paths that it fills.  Fingerprints select declarative mappings, which turn
prompts, instructions and message lists into the same canonical turns.

The template marks each turn as ``<turn>role``, a line break, the text and
``</turn>``.  Where a role or text holds such a mark itself, a backslash is put
after its first character, and one more where there were some already, so the
marks of the template stay unique and every text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNT_ROLES = ("assistant",)


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths it fills and the turns they stand for.

    ``turns`` pairs a role with the path of its text.  ``messages`` instead
    names a list and its fields for role and text; ``roles`` renames roles.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()

    def path_sets(self) -> list[tuple[str, ...]]:
        """Every set of paths that a record of this layout can fill."""
        return [
            tuple(sorted((*self.required, *more)))
            for size in range(len(self.optional) + 1)
            for more in combinations(self.optional, size)
        ]


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), messages=("messages", "role", "content")),
    Layout(("messages[].role", "messages[].text"), messages=("messages", "role", "text")),
    Layout(
        ("conversations[].from", "conversations[].value"),
        messages=("conversations", "from", "value"),
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout(("prompt",), ("system", "response"), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), ("system",), (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout(
        ("instruction",),
        ("system", "input", "output"),
        (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
    Layout(("question", "answer"), turns=(("user", "question"), ("assistant", "answer"))),
)


def _paths(kind: T.DataType, name: str) -> list[str]:
    """Leaf paths below a field; ``[]`` marks a list."""
    if isinstance(kind, T.ArrayType):
        return _paths(kind.elementType, f"{name}[]")
    if isinstance(kind, T.StructType):
        return [path for field in kind for path in _paths(field.dataType, f"{name}.{field.name}")]
    return [name]


def _field(path: str) -> Column:
    return F.col(".".join(f"`{part}`" for part in path.split(".")))


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.concat_ws("\n", paths))


def schema_fingerprint(df: DataFrame, fields: list[str]) -> Column:
    """Hash of the paths below ``fields`` that a record fills.

    A field counts as filled when it isn't null; all paths inside a list count
    when the list itself isn't null.
    """
    paths = sorted(path for name in fields for path in _paths(df.schema[name].dataType, name))
    filled = [F.when(_field(path.split("[]")[0]).isNotNull(), F.lit(path)) for path in paths]
    return _fingerprint(F.array_compact(F.array(*filled)))


def _turns(layout: Layout) -> Column:
    """The canonical turns of a record of ``layout``; null texts are empty."""
    if layout.messages:
        name, role, text = layout.messages
        renamed = dict(layout.roles)

        def turn(message: Column) -> Column:
            said = F.coalesce(message[role].cast("string"), F.lit(""))
            for old, new in renamed.items():
                said = F.when(message[role] == old, F.lit(new)).otherwise(said)
            return F.struct(said.alias("role"), F.coalesce(message[text].cast("string"), F.lit("")).alias("text"))

        return F.transform(F.array_compact(_field(name)), turn)
    return F.array(
        *[F.struct(F.lit(role).alias("role"), _field(path).cast("string").alias("text")) for role, path in layout.turns]
    )


def canonical_turns(df: DataFrame, fields: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of each record as ``array<struct<role, text>>``; null for an unknown layout.

    ``fields`` names the columns that belong to the record.  Fields that a
    layout lists but the record leaves out give no turn.
    """
    present = {path for name in fields for path in _paths(df.schema[name].dataType, name)}
    found = schema_fingerprint(df, fields)
    chosen = F.lit(None).cast(TURNS)
    for layout in layouts:
        sets = [paths for paths in layout.path_sets() if present.issuperset(paths)]
        if not sets:
            continue
        known = Layout(
            layout.required,
            turns=tuple((role, path) for role, path in layout.turns if path in present),
            messages=layout.messages,
            roles=layout.roles,
        )
        turns = _turns(known)
        if not layout.messages:
            turns = F.filter(turns, lambda turn: turn["text"].isNotNull())
        prints = [_fingerprint(F.array(*map(F.lit, paths))) for paths in sets]
        chosen = F.when(found.isin(*prints), turns.cast(TURNS)).otherwise(chosen)
    return chosen


def escaped(text: Column) -> Column:
    """``text`` without any mark of the template."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _role_line(role: Column) -> Column:
    """A role in one line: backslashes and line breaks are written as escapes."""
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    return unescaped(F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")))


def format_turns(turns: Column) -> Column:
    """One training text for an ``array<struct<role, text>>``."""
    written = F.transform(
        turns,
        lambda turn: F.concat(F.lit(OPEN), _role_line(turn["role"]), F.lit("\n"), escaped(turn["text"]), F.lit(CLOSE)),
    )
    return F.array_join(written, "")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    parts = F.split(formatted, CLOSE)
    bodies = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.substring(part, len(OPEN) + 1, 2**31 - 1))

    def turn(body: Column) -> Column:
        end = F.instr(body, "\n")
        return F.struct(
            _role(F.substring(body, F.lit(1), end - 1)).alias("role"),
            unescaped(F.substring(body, end + 1, F.length(body))).alias("text"),
        )

    return F.transform(bodies, turn)


def loss_spans(turns: Column, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> Column:
    """Where in the formatted text the model's own words stand: ``array<struct<start, length>>``.

    Positions count characters from 0 and cover the escaped text of each turn
    whose role is learnt, without its marks.
    """
    sizes = F.transform(
        turns,
        lambda turn: F.struct(
            (F.length(_role_line(turn["role"])) + len(OPEN) + 1).alias("head"),
            F.length(escaped(turn["text"])).alias("length"),
            turn["role"].isin(*learnt_roles).alias("learnt"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, size: Column) -> Column:
        span = F.struct((state["at"] + size["head"]).alias("start"), size["length"].alias("length"))
        return F.struct(
            (state["at"] + size["head"] + size["length"] + len(CLOSE)).alias("at"),
            F.when(size["learnt"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(sizes, start, add, lambda state: state["spans"])


def read_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped text of each span."""
    return F.transform(spans, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["length"])))


def format_records(
    df: DataFrame, fields: list[str], keep: list[str], layouts: tuple[Layout, ...] = LAYOUTS
) -> DataFrame:
    """``keep`` columns, ``formatted`` text and ``loss_spans`` for every record.

    Records of unknown layout get null in both.  A record without turns is an
    empty text.  Repeated rows are formatted as often as they occur.
    """
    turned = df.select(*keep, canonical_turns(df, fields, layouts).alias("_turns"))
    return turned.select(
        *keep, format_turns(F.col("_turns")).alias("formatted"), loss_spans(F.col("_turns")).alias("loss_spans")
    )


def gather_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """(conv_id, messages) from a table with one row per turn.

    Turns follow ``turn_col``; a null comes first, and equal ones are ordered by
    role, then text.  Rows with a null id form one conversation.
    """
    message = F.struct(F.col(turn_col).alias("turn"), F.col("role").alias("role"), F.col("text").alias("text"))
    gathered = rows.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("sorted"))
    without_turn = F.transform("sorted", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return gathered.select("conv_id", without_turn.alias("messages"))


def training_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation of a table of turns and return digests of what the result says.

    All columns but ``conv_id`` are read back from the formatted text and its
    loss spans.
    """
    formatted = format_records(gather_turns(rows), ["messages"], ["conv_id"])
    back = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_spans(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"),
    )
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
