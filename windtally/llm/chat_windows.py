"""Split conversations into training examples that fit a token budget, each with a loss mask.

Whole turns are packed greedily into windows using prefix sums of their token counts. Each later
window starts by repeating the system turn and some recent history, and repeated turns are excluded
from the loss mask. Every assistant turn is therefore trained on exactly once, always in context.

Conversations are partitioned into sections with a bounded number of turns, each with its own copy
of the system turn and history, so even a very long one is distributed across the cluster. Nearly
all fit in one section, and their texts are shuffled once. All logic uses Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.chat_template import ChatTemplate
from windtally.llm.columns import prefix_sums, sanitize_text
from windtally.operators.ordering import number_rows_by_range
from windtally.runtime.scratch import broadcast_if_small, materialize

SYSTEM, ASSISTANT = "system", "assistant"
SECTION_TURNS = 1024

# Each control string counts as one token: one per window and three per turn.
_WINDOW_MARKERS, _TURN_MARKERS = 1, 3

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def estimate_tokens(text: Column) -> Column:
    """Count one token per 1-4 letters, 1-3 digits, or any other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """The token limit of a window, and the turn and token limits of its repeated history."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    count_tokens: Callable[[Column], Column] = estimate_tokens

    def __post_init__(self):
        if self.max_tokens < 1 or min(self.history_turns, self.history_tokens) < 0:
            raise ValueError("a budget needs tokens, and a history of 0 or more")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per window.

    A conversation's windows are ordered by ``section`` (out of ``n_sections``) and ``window_no``.
    Each has its ``text`` and ``n_tokens``, and its first ``n_repeated`` turns already appeared in
    an earlier window. ``loss_spans`` holds the ``[start, end)`` code point ranges of the texts of
    its remaining assistant turns. The system turn is the first turn, if its role is ``system``.

    Turns are never truncated or dropped: one that does not fit alongside the system turn gets its
    own window, flagged ``over_budget``. Null roles and texts are treated as empty. Rows with a null
    ``turn`` sort last, ties are broken by role and then text, and duplicate rows count as separate
    turns. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows, and
    other columns are ignored.
    """
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sections = _assign_sections(
        normalized, section_turns, budget.history_turns
    ).groupBy("conv_id", "section")
    sections = sections.agg(
        F.max("n_sections").alias("n_sections"),
        F.count_if("carried").cast("int").alias("n_carried"),
        F.bool_or("opens").alias("has_opening"),
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("rows"),
    )
    has_system = F.col("has_opening") & (F.col("rows")[0]["role"] == SYSTEM)
    rendered = F.transform("rows", lambda row: _render_turn(row, template, budget))
    with_spans = (
        sections.withColumns({"n_system": has_system.cast("int"), "turns": rendered})
        .withColumn("sums", prefix_sums(F.col("turns.n_tokens")))
        .withColumn("spans", _window_spans(budget))
    )
    section_cols = ["conv_id", "section", "n_sections"]
    windows = with_spans.select(
        *section_cols, F.inline(F.transform("spans", _build_window))
    )
    lengths = F.transform("shown", lambda turn: F.length(turn["text"]))
    return windows.withColumn(
        "offsets", prefix_sums(lengths, len(template.begin))
    ).select(
        *section_cols,
        "window_no",
        "n_repeated",
        "n_tokens",
        (F.col("n_tokens") > budget.max_tokens).alias("over_budget"),
        F.concat(F.lit(template.begin), F.array_join("shown.text", "")).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window, adding its non-repeated ``turns`` and the loss mask's ``targets``."""

    def extract_target(span: Column) -> Column:
        start, end = (span[field].cast("int") for field in ("start", "end"))
        return template.unescape(F.substring("text", start + 1, end - start))

    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    return windows.withColumns(
        {"turns": new_turns, "targets": F.transform("loss_spans", extract_target)}
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from the windows alone, to reconcile with the source.

    ``turns_sha256`` covers the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` covers the ``loss_chars`` code points in the loss mask. Partial SHA-256 digests
    cannot be merged, so a multi-section conversation is collected into one row before hashing.
    Single-section conversations are hashed in place.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def roll_up(
        df: DataFrame, keys: list[str], order_col: str, should_hash: Column
    ) -> DataFrame:
        """Sum the counts and concatenate the texts, hashing them where ``should_hash`` is true."""
        parts = F.sort_array(F.collect_list(F.struct(order_col, *text_exprs))).alias(
            "parts"
        )
        totals = [F.sum(name).alias(name) for name in count_exprs]
        aggregated = df.groupBy(*keys).agg(
            F.max(n_sections).alias("n_sections"), parts, *totals
        )
        concatenated = {name: F.array_join(f"parts.{name}", "") for name in text_exprs}
        return aggregated.withColumns(
            {
                name: F.when(should_hash, F.sha2(col, 256)).otherwise(col)
                for name, col in concatenated.items()
            }
        )

    n_sections = F.col("n_sections")
    text_exprs = {
        "turns_sha256": F.array_join(F.transform("turns", serialize_turn), ""),
        "loss_sha256": F.array_join("targets", ""),
    }
    count_exprs = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length(text_exprs["loss_sha256"]),
        "formatted_chars": F.length("text"),
    }
    parsed = parse_windows(windows, template).withColumns(text_exprs | count_exprs)
    sections = roll_up(parsed, ["conv_id", "section"], "window_no", n_sections == 1)
    return roll_up(sections, ["conv_id"], "section", n_sections > 1).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _assign_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a section, with ``carried`` copies in later ones that may repeat it."""
    turns = turns.withColumn("conversation", F.struct("conv_id"))
    turn_counts = turns.groupBy("conversation").count()
    long_convs = materialize(
        turn_counts.filter(F.col("count") > section_turns).drop("count")
    )
    defaults = {"section": 0, "n_sections": 1, "carried": False, "opens": True}
    defaults = {name: F.lit(value) for name, value in defaults.items()}
    if long_convs.isEmpty():
        return turns.repartition("conv_id").withColumns(defaults)

    def section_of(position: Column) -> Column:
        return F.floor((position - 1) / section_turns).cast("int")

    long_convs = broadcast_if_small(long_convs)
    long_conv_turns = turns.join(long_convs, "conversation", "semi")
    numbered = number_rows_by_range(
        long_conv_turns, ["conversation"], list(map(F.col, _TURN_SORT_COLUMNS))
    )
    position = F.col("position")
    size = F.col("group_size")
    is_system = (position == 1) & (F.col("role") == SYSTEM)
    needed_until = F.when(is_system, size).otherwise(
        F.least(position + history_turns, size)
    )
    sections = F.explode(F.sequence(section_of(position), section_of(needed_until)))
    sectioned = numbered.withColumn("section", sections).select(
        *turns.columns,
        "section",
        (section_of(size) + 1).alias("n_sections"),
        (F.col("section") > section_of(position)).alias("carried"),
        (position == 1).alias("opens"),
    )
    return (
        turns.join(long_convs, "conversation", "anti")
        .withColumns(defaults)
        .unionByName(sectioned)
    )


def _render_turn(row: Column, template: ChatTemplate, budget: WindowBudget) -> Column:
    role, text = row["role"], row["text"]
    n_tokens = (
        sum(budget.count_tokens(template.escape(col)) for col in (role, text))
        + _TURN_MARKERS
    )
    return F.struct(
        template.render(role, text).alias("text"),
        n_tokens.alias("n_tokens"),
        (role == ASSISTANT).alias("is_target"),
    )


def _window_spans(budget: WindowBudget) -> Column:
    """Return each window's first ``history`` turn and first new turn (``start``) in a section."""
    token_sums = F.col("sums")
    n_system = F.col("n_system")
    n_turns = F.size("turns")
    capacity = budget.max_tokens - _WINDOW_MARKERS - token_sums[n_system]

    def start_window(turn: Column) -> Column:
        turn_tokens = token_sums[F.least(turn + 1, n_turns)] - token_sums[turn]
        history_budget = F.least(capacity - turn_tokens, F.lit(budget.history_tokens))
        candidates = F.sequence(F.greatest(turn - budget.history_turns, n_system), turn)
        history = F.array_min(
            F.filter(
                candidates, lambda i: token_sums[turn] - token_sums[i] <= history_budget
            )
        )
        return F.struct(F.coalesce(history, turn).alias("history"), turn.alias("start"))

    def add_turn(spans: Column, turn: Column) -> Column:
        fits = (
            token_sums[turn + 1] - token_sums[F.element_at(spans, -1)["history"]]
            <= capacity
        )
        return F.when(fits, spans).otherwise(F.array_append(spans, start_window(turn)))

    first = F.greatest("n_carried", n_system)
    remaining = F.filter(
        F.sequence(first, n_turns), lambda turn: (turn > first) & (turn < n_turns)
    )
    return F.aggregate(remaining, F.array(start_window(first)), add_turn)


def _build_window(span: Column, number: Column) -> Column:
    token_sums = F.col("sums")
    n_system = F.col("n_system")
    history = span["history"]
    end = F.coalesce(F.get("spans", number + 1)["start"], F.size("turns"))
    window_turns = F.concat(
        F.slice("turns", 1, n_system), F.slice("turns", history + 1, end - history)
    )
    is_first = (number == 0) & (F.col("section") == 0)
    return F.struct(
        number.alias("window_no"),
        F.when(is_first, 0)
        .otherwise(n_system + span["start"] - history)
        .alias("n_repeated"),
        (
            _WINDOW_MARKERS
            + token_sums[n_system]
            + token_sums[end]
            - token_sums[history]
        ).alias("n_tokens"),
        window_turns.alias("shown"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    offsets = F.col("offsets")
    header_chars = F.length(template.header(F.lit(ASSISTANT)))

    def to_loss_span(turn: Column, index: Column) -> Column:
        start = offsets[index] + header_chars
        end = offsets[index + 1] - len(template.turn_end)
        in_loss_mask = turn["is_target"] & (index >= F.col("n_repeated"))
        return F.when(in_loss_mask, F.struct(start.alias("start"), end.alias("end")))

    return F.array_compact(F.transform("shown", to_loss_span))
