"""Format conversations as training text with loss masks, using a declarative chat template and only Spark SQL.

Turns are collected into parts of bounded size, never into whole conversations. To validate turn order, each part is
reduced to a transition table of the role state machine, and only those small tables are composed per conversation.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.expressions import null_to_empty

_ESCAPE = "\\"
_REJECTED = -1


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "primed", "user": "asked"},
        "primed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format and allowed role order of a conversation. Defaults to ChatML.

    Attributes:
        turn_start, role_end, turn_end: A turn is rendered as ``turn_start + role + role_end + text + turn_end``.
        reserved: Additional control strings that must not appear unescaped in text.
        transitions: Maps each state to its allowed roles and their next states. The first key is the initial state.
        final_states: The states in which a conversation is complete.
        loss_roles: The roles whose text contributes to the training loss.
        learn_turn_end: Whether the end marker of those roles' turns also contributes to the loss.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final_states: tuple[str, ...] = ("answered",)
    loss_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if not self.role_end or any(
            len(control) < 2 or _ESCAPE in control for control in self.control_strings
        ):
            raise ValueError(
                "role_end must not be empty; control strings need two characters and no backslash"
            )
        referenced = {
            state for edges in self.transitions.values() for state in edges.values()
        }.union(self.final_states)
        if unknown := referenced - self.transitions.keys():
            raise ValueError(f"Unknown states: {', '.join(sorted(unknown))}")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The special strings that only the template may emit."""
        return self.turn_start.strip(), self.turn_end.strip(), *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting one after the first character of each control string."""
        pattern = "|".join(map(_escape_regex, self.control_strings))
        return F.regexp_replace(
            F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE)),
            f"(?s)(?={pattern})(.)",
            r"$1\\",
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as header, body and end-marker segments, each a struct of ``text`` and ``loss``."""
        is_loss_role = role.isin(*self.loss_roles)
        escaped_role = F.replace(
            self.escape(role), F.lit(self.role_end), F.lit(_ESCAPE + self.role_end)
        )
        segments = (
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                F.lit(False),
            ),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.learn_turn_end)),
        )
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into turns, as structs of the original ``role`` and ``text``."""
        start, role_end, end = map(
            _escape_regex, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(
            rf"(?s){start}((?:\\.|(?!{role_end}).)*+){role_end}(.*?){end}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def format_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into parts of at most ``part_turns`` turns.

    Returns ``conv_id``, ``part`` (zero-based, in turn order), ``n_turns``, ``segments`` (structs of ``text`` and
    ``loss``) and ``formatted`` (the concatenated segments). Two flags apply to the whole conversation: ``in_order`` is
    true if every role transition is valid, and ``complete`` is true if it also ends in a final state. All conversations
    are formatted regardless of these flags.

    Null texts and roles are treated as empty, and null turn numbers sort last. Rows with duplicate turn numbers are
    kept and ordered by role and text. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    # A struct join key is null-safe, so rows with a null conv_id still match.
    bucket_key = F.struct(
        "conv_id", F.call_function("div", turn, F.lit(part_turns)).alias("number")
    )
    bucketed_df = df.select(
        bucket_key.alias("stretch"),
        turn.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    parts_df = _split_into_parts(bucketed_df, ["turn", "role", "text"], part_turns)
    validation_df = _validate_turn_order(
        _split_into_parts(bucketed_df, ["turn", "role"], part_turns), template
    )
    formatted_df = parts_df.join(validation_df, "stretch").select(
        "stretch.conv_id",
        (F.col("first_part") + F.col("overflow")).alias("part"),
        F.size("turns").alias("n_turns"),
        "in_order",
        "complete",
        F.flatten(
            F.transform("turns", lambda t: template.segments(t.role, t.text))
        ).alias("segments"),
    )
    return formatted_df.withColumn("formatted", F.array_join("segments.text", ""))


def _split_into_parts(df: DataFrame, fields: list[str], part_turns: int) -> DataFrame:
    """Collect sorted ``turns`` per turn-number bucket (``stretch``). Duplicates can overflow into extra parts."""
    row_idx = F.row_number().over(Window.partitionBy("stretch").orderBy(*fields)) - 1
    ranked_df = df.withColumn(
        "overflow", F.call_function("div", row_idx, F.lit(part_turns))
    )
    return ranked_df.groupBy("stretch", "overflow").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    )


def _validate_turn_order(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the role state machine per conversation. Return the validation flags and first part index per bucket."""
    state_ids = {state: i for i, state in enumerate(template.transitions)}

    def apply_transition(state: Column, role: Column) -> Column:
        next_state = F.when(F.lit(False), _REJECTED)
        for source, edges in template.transitions.items():
            for allowed_role, target in edges.items():
                next_state = next_state.when(
                    (state == state_ids[source]) & (role == allowed_role),
                    state_ids[target],
                )
        return next_state.otherwise(_REJECTED)

    exit_states = F.transform(
        F.lit(list(state_ids.values())),
        lambda state: F.aggregate("turns.role", state, apply_transition),
    )
    conversations_df = parts_df.groupBy("stretch.conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("stretch", "overflow", exit_states.alias("exits")))
        ).alias("chain")
    )
    last_state = F.aggregate(
        "chain",
        F.lit(0),
        lambda state, part: F.coalesce(F.get(part.exits, state), F.lit(_REJECTED)),
    )
    exploded_df = conversations_df.select("chain", last_state.alias("last")).select(
        "last", F.posexplode("chain").alias("first_part", "link")
    )
    return exploded_df.filter("link.overflow = 0").select(
        "link.stretch",
        "first_part",
        (F.col("last") != _REJECTED).alias("in_order"),
        F.col("last")
        .isin(*(state_ids[state] for state in template.final_states))
        .alias("complete"),
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
