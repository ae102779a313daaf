"""Chat formatting with perspective rotation, using only Spark built-ins.

Each conversation yields one training example per participant. That participant is rendered as the assistant and
all others as named users, and the loss covers only the assistant's turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.columns import bind, null_to_empty
from pitchframe.operators.joins import lookup_aggregates
from pitchframe.operators.ordered import with_running_totals
from pitchframe.sources.scratch import materialize

_EXAMPLE_KEY = ["conv_id", "perspective"]
_OUTPUT_COLUMNS = [
    *_EXAMPLE_KEY,
    "part",
    "n_turns",
    "text",
    "loss_spans",
    "n_parts",
    "offset",
]


@dataclass(frozen=True)
class ChatTemplate:
    """Headers and delimiters for each turn; ChatML by default. ``%s`` in ``user`` is replaced by the speaker's name.

    ``markers`` are reserved for the template. In texts and names, a backslash after the first character escapes them.
    """

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: Column) -> Column:
        for marker in self.markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_role: str = "system",
    unknown_role: str = "unknown",
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` (the speaker) and ``text`` from each participant's perspective.

    Returns ``conv_id``, ``perspective``, ``n_turns``, the rendered ``text`` and ``loss_spans``. Each span covers the
    content and end marker of one assistant turn, with ``start`` and ``end`` as zero-based code point offsets.

    An example is one row unless its rendered length exceeds roughly ``part_chars``. Longer examples are split into
    ``n_parts`` rows so that no task has to hold the full text. These rows are numbered by ``part``, and each starts
    at code point ``offset`` of the full text. Use ``assemble_examples`` to recombine them.

    ``system_role`` is not a participant, so system-only conversations yield no examples. A null role becomes
    ``unknown_role``, null text becomes empty, and rows with a null ``conv_id`` form one conversation. Turns are
    deduplicated and sorted by turn number (nulls first), role and text. Whitespace in names becomes ``_``, and text
    is unchanged apart from marker escaping. Other columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(unknown_role))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), null_to_empty("text").alias("text")
    )
    size = (
        F.length("text").cast("bigint")
        + F.length("role")
        + len(template.user + template.end + template.separator)
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias(
        "turns"
    )

    def render_single_part(df: DataFrame) -> DataFrame:
        speakers = F.explode(F.array_distinct("turns.role"))
        conversations = (
            df.groupBy("conv_id").agg(sorted_turns).withColumn("perspective", speakers)
        )
        single_parts = conversations.selectExpr(
            "*", "0L AS part", "1L AS n_parts", "0L AS offset"
        )
        return _render_turns(single_parts, template, system_role).select(
            *_OUTPUT_COLUMNS
        )

    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(size).alias("size")
    )
    long_ids = materialize(sizes.filter(F.col("size") > part_chars).select("long_id"))
    if long_ids.isEmpty():
        return render_single_part(turns)

    is_long = F.expr("conv_id <=> long_id")
    long_turns = materialize(turns.join(long_ids, is_long, "left_semi").distinct())
    totals = with_running_totals(
        long_turns, ["conv_id"], ["turn", "role", "text"], chars_so_far=size
    )
    parts = totals.groupBy(
        "conv_id", F.floor((F.col("chars_so_far") - size) / part_chars).alias("part")
    ).agg(sorted_turns)
    speakers = materialize(
        long_turns.selectExpr("conv_id AS long_id", "role AS perspective").distinct()
    )
    rendered = materialize(
        _render_turns(parts.join(speakers, is_long), template, system_role)
    )
    return render_single_part(turns.join(long_ids, is_long, "left_anti")).union(
        _number_parts(rendered).select(*_OUTPUT_COLUMNS)
    )


def assemble_examples(parts: DataFrame) -> DataFrame:
    """Combine parts into one row per conversation and perspective, with loss spans relative to the full text.

    Each example must fit in a single task's memory.
    """

    def shift_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[bound] + F.col("offset")).alias(bound)
                for bound in ("start", "end")
            )
        )

    part_struct = F.struct(
        "part", "text", F.transform("loss_spans", shift_span).alias("spans")
    )
    examples = parts.groupBy(*_EXAMPLE_KEY).agg(
        F.sum("n_turns"), F.sort_array(F.collect_list(part_struct))
    )
    merged_columns = F.concat_ws("", "parts.text").alias("text"), F.flatten(
        "parts.spans"
    ).alias("loss_spans")
    return examples.toDF(*_EXAMPLE_KEY, "n_turns", "parts").select(
        *_EXAMPLE_KEY, "n_turns", *merged_columns
    )


def _render_turns(
    parts: DataFrame, template: ChatTemplate, system_role: str
) -> DataFrame:
    """Replace the sorted ``turns`` with their count, rendered text and loss spans for the row's ``perspective``."""

    def render_turn(turn: Column) -> Column:
        is_assistant = turn["role"] == F.col("perspective")
        user_header = F.format_string(
            template.user, template.escaped(F.regexp_replace(turn["role"], r"\s", "_"))
        )
        header = (
            F.when(turn["role"] == system_role, template.system)
            .when(is_assistant, template.assistant)
            .otherwise(user_header)
        )
        text = F.concat(
            header,
            template.escaped(turn["text"]),
            F.lit(template.end + template.separator),
        )
        return F.struct(text.alias("text"), is_assistant.alias("own"))

    def build_loss_span(segment: Column, stop: Column) -> Column:
        start = stop - F.length(segment["text"]) + len(template.assistant)
        end = stop - len(template.separator)
        return F.when(segment["own"], F.struct(start.alias("start"), end.alias("end")))

    def build_example(segments: Column) -> Column:
        end_offsets = _prefix_sums(
            F.transform(segments, lambda segment: F.length(segment["text"])),
            F.size(segments),
        )
        spans = F.array_compact(F.zip_with(segments, end_offsets, build_loss_span))
        return F.struct(
            F.concat_ws("", segments["text"]).alias("text"), spans.alias("loss_spans")
        )

    rendered = F.inline(F.array(bind(F.transform("turns", render_turn), build_example)))
    parts = parts.filter(F.col("perspective") != system_role)
    return parts.select("*", F.size("turns").alias("n_turns"), rendered).drop("turns")


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute inclusive prefix sums, doubling the stride on each pass to avoid quadratic time for many turns."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(count))),
        values.cast("array<int>"),
        scan_step,
    )


def _number_parts(parts: DataFrame) -> DataFrame:
    """Renumber each example's parts consecutively from zero, and add ``n_parts`` and ``offset``."""
    parts = parts.withColumn("example", F.struct(*_EXAMPLE_KEY))
    sizes = materialize(
        parts.select("example", "part", F.length("text").alias("chars"))
    )
    sizes_with_counts = lookup_aggregates(
        sizes, sizes, ["example"], n_parts=F.count("*")
    )
    totals = with_running_totals(
        sizes_with_counts,
        ["example"],
        ["part"],
        sizes,
        number=F.lit(1),
        stop=F.col("chars"),
    )
    parts_with_totals = parts.join(materialize(totals), ["example", "part"])
    return parts_with_totals.withColumns(
        {"part": F.expr("number - 1"), "offset": F.expr("stop - chars")}
    )
